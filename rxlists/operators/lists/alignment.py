"""Match the names of substances supplied from abroad to their local names."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    posexplode,
    split,
    when,
)

from rxlists.functions import substances
from rxlists.functions.text import fold, strip
from rxlists.operators.common.edit_distance import edit_distance_join
from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import first_row_per_group
from rxlists.operators.lists.editions import filter_barcoded_rows
from rxlists.operators.lists.substances import FOREIGN_FILTER, parse_lines
from rxlists.sources.scratch import materialize

# In shorter phonetic keys, one edit more likely means a different substance than a spelling variant.
MIN_SIMILAR_LENGTH = 8

# Ordered by decreasing confidence. A match's ``rank`` is its index in this list.
MATCH_TYPES = ["exact", "spelling", "salt_form", "similar", "unmatched"]

_FOREIGN_NAME_KEY = ["site_id", "foreign_name", "foreign_part"]
_CANDIDATE_COLUMNS = ["local_name", "local_sound"]


def match_substance_names(lines: DataFrame, licence_rows: DataFrame) -> DataFrame:
    """Match each substance on a site's foreign lists to its best ``local_name``, if any.

    A ``foreign_name`` that combines substances has one row per ``foreign_part``. Local names come
    from the active substance lists and the licensed products, across all sites and editions.
    Numbers, subtype letters and the metal of a simple salt must match exactly. ``listed_at_site``
    indicates whether the substance has ever been on the site's own local lists, in any salt form;
    a ``similar`` match doesn't count. ``match_type`` gives the confidence of the match:

    ========== ==========================================================================
    exact      equal after normalization: ``PARASETAMOL`` and ``parasetamol``
    spelling   same phonetic key and salt: ``ceftriaxone sodium`` and ``seftriakson sodyum``
    salt_form  same phonetic key, different salt: ``imatinib`` and ``imatinib mesilat``
    similar    phonetic key one edit from a name at the same site; review manually
    unmatched  no matching local name
    ========== ==========================================================================

    Ties are broken by the most frequent name. Candidates are reduced to one name per join key, so
    substances with many spelling variants cause no extra fan-out.
    """
    names = materialize(_extract_substance_names(lines, licence_rows)).filter(
        "folded != ''"
    )
    foreign = names.filter("foreign_name IS NOT NULL").withColumnRenamed(
        "name", "foreign_part"
    )
    foreign = foreign.select(
        *_FOREIGN_NAME_KEY, "folded", "salt", "marks", explode("sounds").alias("sound")
    )
    local = names.filter("foreign_name IS NULL").selectExpr(
        "*",
        "sounds[0] AS sound",
        "name AS local_name",
        "sounds[0] || ' ' || marks AS local_sound",
    )
    local_by_site = materialize(
        _get_most_frequent_names(local, ["site_id", "marks", "sound"])
    )

    # Build one match key for each of the first three ranks.
    substance_key = concat_ws(" ", "sound", "marks")
    match_keys = posexplode(
        array("folded", concat_ws(" ", substance_key, "salt"), substance_key)
    )
    join_key = ["rank", "shared"]
    lookup = _get_most_frequent_names(
        local.select("*", match_keys.alias(*join_key)), join_key
    )
    candidate_dfs = [
        salted_join(
            foreign.select(*_FOREIGN_NAME_KEY, match_keys.alias(*join_key)),
            lookup,
            join_key,
            spread_by=_FOREIGN_NAME_KEY,
        ),
        _find_similar_site_names(foreign, local_by_site).withColumn(
            "rank", lit(MATCH_TYPES.index("similar"))
        ),
        foreign.select(_FOREIGN_NAME_KEY).withColumn(
            "rank", lit(MATCH_TYPES.index("unmatched"))
        ),
    ]
    candidates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs
    )
    candidates = candidates.select(
        *_FOREIGN_NAME_KEY, *_CANDIDATE_COLUMNS, "rank", "count"
    )
    best_matches = materialize(
        first_row_per_group(
            candidates, _FOREIGN_NAME_KEY, ["rank", -col("count"), "local_name"]
        )
    )

    listed = local_by_site.selectExpr("site_id", "local_sound", "true AS listed")
    listed_at_site = expr(
        "listed IS NOT NULL AND match_type != 'similar' AS listed_at_site"
    )
    return (
        salted_join(
            best_matches,
            listed,
            ["site_id", "local_sound"],
            spread_by=_FOREIGN_NAME_KEY,
            how="left",
        )
        .withColumn("match_type", get(lit(MATCH_TYPES), "rank"))
        .select(*_FOREIGN_NAME_KEY, "local_name", "match_type", listed_at_site)
    )


def _extract_substance_names(lines: DataFrame, licence_rows: DataFrame) -> DataFrame:
    """Extract each site's individual substance names, with their row ``count`` and match keys.

    Names from a foreign list also carry the full ``foreign_name`` they were extracted from.
    """
    listed = parse_lines(lines.distinct()).selectExpr(
        "site_id",
        "substance AS names",
        f"IF({FOREIGN_FILTER}, substance, NULL) AS foreign_name",
    )
    licensed = filter_barcoded_rows(
        licence_rows.dropDuplicates(["site_id", "published_at", "row_idx"])
    )
    licensed = licensed.selectExpr("site_id", "etkin_madde AS names")
    words = col("words")
    active_words = col("active")
    phonetic_part = col("spoken")
    is_local = col("foreign_name").isNull()
    phonetic_keys = when(is_local, array(substances.sound_key(phonetic_part)))
    return (
        listed.unionByName(licensed, allowMissingColumns=True)
        .withColumn("piece", explode(split("names", "[+,/]")))
        .groupBy("site_id", "foreign_name", strip("piece").alias("name"))
        .count()
        .withColumn("words", substances.tokenize_substance("name"))
        .withColumn("active", substances.active_ingredient_words(words))
        .withColumn("spoken", substances.phonetic_part(active_words))
        .withColumn("marks", substances.exact_match_part(active_words))
        .withColumn(
            "sounds",
            phonetic_keys.otherwise(substances.phonetic_variants(phonetic_part)),
        )
        .withColumns({"folded": fold("name"), "salt": substances.salt_form(words)})
        .drop("words", "active", "spoken")
    )


def _get_most_frequent_names(local: DataFrame, keys: list[str]) -> DataFrame:
    name_counts = local.groupBy(*keys, *_CANDIDATE_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    return first_row_per_group(name_counts, keys, [-col("count"), "local_name"])


def _find_similar_site_names(foreign: DataFrame, local_by_site: DataFrame) -> DataFrame:
    join_key = ["site_id", "marks", "sound"]
    has_min_length = length("sound") >= MIN_SIMILAR_LENGTH
    pairs = edit_distance_join(
        foreign.filter(has_min_length)
        .selectExpr("site_id", "marks", "sound AS text")
        .distinct(),
        local_by_site.filter(has_min_length).withColumnRenamed("sound", "candidate"),
        within=["site_id", "marks"],
        max_distance=1,
    )
    best_matches = _get_most_frequent_names(
        pairs.withColumnRenamed("text", "sound"), join_key
    )
    return salted_join(foreign, best_matches, join_key, spread_by=_FOREIGN_NAME_KEY)
