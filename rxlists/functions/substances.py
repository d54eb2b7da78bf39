"""Normalization and phonetic matching of active substance names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    array_union,
    coalesce,
    lit,
    regexp_replace,
    size,
    split,
    str_to_map,
    transform,
    translate,
    when,
)

from rxlists.functions.text import ascii_upper, words

# Salts, esters and hydration states, each in Turkish, English and Latin where they differ.
SALT_WORDS = """
    ASETAT ACETATE ACETAS
    BESILAT BESILATE BESYLATE
    BIKARBONAT BICARBONATE
    BROMUR BROMIDE BROMIDUM
    DIHIDRAT DIHYDRATE
    DIHIDROKLORUR DIHYDROCHLORIDE
    DISODYUM DISODIUM
    FLORUR FLUORIDE
    FOSFAT PHOSPHATE PHOSPHAS
    FUMARAT FUMARATE
    GLUKONAT GLUCONATE
    HIDRAT HYDRATE
    HIDROBROMUR HYDROBROMIDE HBR
    HIDROKLORUR HYDROCHLORIDE HYDROCHLORIDUM HCL
    HIDROKSIT HYDROXIDE
    IYODUR IODIDE
    KALSIYUM CALCIUM
    KARBONAT CARBONATE CARBONAS
    KLORUR CHLORIDE CHLORIDUM
    LAKTAT LACTATE
    MAGNEZYUM MAGNESIUM
    MALEAT MALEATE
    MESILAT MESILATE MESYLATE
    MONOHIDRAT MONOHYDRATE
    NITRAT NITRATE
    OKSIT OXIDE
    POTASYUM POTASSIUM KALIUM
    SITRAT CITRATE CITRAS
    SODYUM SODIUM NATRIUM
    SUKSINAT SUCCINATE
    SULFAT SULFATE SULPHATE SULFAS
    SUSUZ ANHIDR ANHYDROUS
    TARTARAT TARTRAT TARTRATE
    TRIHIDRAT TRIHYDRATE
"""
_SALTS = [line.split() for line in SALT_WORDS.strip().splitlines()]

# Matches names that start with a metal and a word with an anion suffix, e.g. sodium selenite.
_METAL_SALT = r"\A(KALSIYUM|MAGNEZYUM|POTASYUM|SODYUM) [A-Z]+(ATE?|ITE?|IDE?|UR)\b"

# Greek letters that name subtypes, in Turkish and in English where they differ.
_SUBTYPES = [
    ["ALFA", "ALPHA"],
    ["BETA"],
    ["GAMA", "GAMMA"],
    ["DELTA"],
    ["TETA", "THETA"],
    ["ZETA"],
]

# Tokens that must match exactly: numbers, one or two letters, Roman numerals and subtypes.
_DESIGNATOR_PATTERN = (
    rf"[0-9]|\A([A-Z][A-Z]?|[IVX]+|{'|'.join(names[0] for names in _SUBTYPES)})\z"
)

# Maps accented Latin letters to their base letters.
_ACCENTS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}

# Rewrite rules that unify Turkish and Latin-based spellings of the same sound.
_PHONETIC_RULES = (
    ("PH", "F"),
    ("(?<=[CKRST])H", ""),
    ("X", "KS"),
    ("QU|[CQ]", "K"),
    ("W", "V"),
    ("Y", "I"),
    (r"([A-Z])\1+", "$1"),
    (r"(?<=....)(E|UM)\z", ""),
)


def split_substances(text: Column | str) -> Column:
    """Split a list delimited by ``+``, ``,`` or ``/`` into distinct normalized substance names."""
    substances = split(regexp_replace(ascii_upper(text), "[^A-Z0-9+,/]+", ""), "[+,/]")
    return array_remove(array_distinct(substances), "")


def tokenize_substance(name: Column | str) -> Column:
    """Split a name into normalized, unaccented tokens, mapping salts and subtypes to Turkish."""
    synonym_pairs = ",".join(
        f"{word}:{names[0]}" for names in _SALTS + _SUBTYPES for word in names
    )
    turkish_lookup = str_to_map(lit(synonym_pairs))
    unaccented = translate(name, "".join(_ACCENTS), "".join(_ACCENTS.values()))
    tokens = words(regexp_replace(unaccented, r"\p{M}", ""))
    return transform(tokens, lambda word: coalesce(turkish_lookup[word], word))


def active_ingredient_words(tokens: Column) -> Column:
    """Return the active ingredient tokens from the output of ``tokenize_substance``.

    Simple salts such as magnesium carbonate are kept intact, since the metal determines the drug.
    """
    active_tokens = array_except(tokens, _salt_names())
    is_metal_salt = array_join(tokens, " ").rlike(_METAL_SALT)
    return (
        when(is_metal_salt, array_union(F.slice(tokens, 1, 2), active_tokens))
        .when(size(active_tokens) > 0, active_tokens)
        .otherwise(tokens)
    )


def phonetic_part(active_tokens: Column) -> Column:
    """Concatenate the ``active_ingredient_words`` whose spelling varies by language."""
    return array_join(
        F.filter(active_tokens, lambda word: ~_requires_exact_match(word)), ""
    )


def exact_match_part(active_tokens: Column) -> Column:
    """Concatenate the ``active_ingredient_words`` that must match exactly, e.g. B12 or alfa 2b."""
    return array_join(F.filter(active_tokens, _requires_exact_match), "")


def salt_form(tokens: Column) -> Column:
    """Join the salt tokens from ``tokenize_substance`` in alphabetical order."""
    return array_join(array_sort(array_intersect(tokens, _salt_names())), " ")


def sound_key(folded: Column) -> Column:
    """Return a phonetic key for a normalized name, independent of its spelling convention."""
    for pattern, replacement in _PHONETIC_RULES:
        folded = regexp_replace(folded, pattern, replacement)
    return folded


def phonetic_variants(folded: Column) -> Column:
    """Return the candidate Turkish phonetic keys for a foreign name.

    Turkish may or may not soften a C (cefazolin, sefazolin) and voice an S between vowels
    (prednisolone, prednizolon), so there are up to three keys.
    """
    voiced = regexp_replace(folded, "(?<=[AEIOU])S(?=[AEIOU])", "Z")
    softened = [regexp_replace(name, "C(?=[EIY])", "S") for name in (folded, voiced)]
    return array_distinct(transform(array(folded, *softened), sound_key))


def _requires_exact_match(word: Column) -> Column:
    return word.rlike(_DESIGNATOR_PATTERN) | array_contains(_salt_names(), word)


def _salt_names() -> Column:
    return split(lit(" ".join(salt[0] for salt in _SALTS)), " ")
