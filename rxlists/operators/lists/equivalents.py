"""Group equivalent products and find the cheapest in each group."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_sort,
    col,
    count,
    element_at,
    expr,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from rxlists.functions.binding import let, evaluate_once
from rxlists.functions.substances import split_substances
from rxlists.functions.text import WHITE_SPACE_CLASS, fold, is_digits
from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import materialize

_EQUIVALENCE_KEY = ["site_id", "substances", "strength", "dosage_form"]


def parse_presentation(product_name: Column) -> Column:
    """Parse ``strength``, ``pack_size`` and ``dosage_form`` from a name, up to the first ``(``.

    In ``ABC 2,5 mg 28 FİLM TABLET``, the last all-digit token is the pack size. The strength,
    ``2.5MG``, runs from the first token that starts with a digit up to the pack size. The tokens after
    that are the dosage form, ``FILMTABLET``. Returns null if there is no all-digit token.
    """

    def parse_tokens(tokens: Column) -> Column:
        strength_pos = array_position(
            transform(tokens, lambda token: token.rlike(r"\A[0-9]")), True
        )
        pack_pos = array_max(
            transform(tokens, lambda token, i: when(is_digits(token), i + 1))
        )
        return let(
            pack_pos,
            lambda pos: when(
                pos.isNotNull(), _build_presentation_struct(tokens, strength_pos, pos)
            ),
        )

    return let(
        split(substring_index(product_name, "(", 1), f"{WHITE_SPACE_CLASS}+"),
        parse_tokens,
    )


def group_equivalents(catalog: DataFrame) -> DataFrame:
    """Group a site's products that have the same substances, strength and dosage form.

    ``catalog`` has one row per site and barcode, with ``urun_adi``, ``etkin_madde``, ``is_active``
    and ``price``. A group is identified by its lowest barcode. Its ``cheapest_barkod`` is the active
    product with the lowest ``unit_price``, with ties broken by barcode. Products are excluded unless
    they have a substance and a complete result from ``parse_presentation``.
    """
    # The extra decimal scale prevents the division from rounding before the final cast.
    unit_price = (col("price").cast("decimal(22,6)") / col("pack_size")).cast(
        "decimal(20,4)"
    )
    substances = array_join(array_sort(split_substances("etkin_madde")), "+")
    products = materialize(
        catalog.withColumn("parts", evaluate_once(parse_presentation(col("urun_adi"))))
        .select("*", "parts.*", substances.alias("substances"))
        .filter(
            "substances != '' AND strength != '' AND dosage_form != '' AND pack_size > 0"
        )
        .select(
            *_EQUIVALENCE_KEY,
            "barkod",
            "pack_size",
            "is_active",
            unit_price.alias("unit_price"),
        )
    )
    price_sort_key = when(
        expr("is_active AND unit_price IS NOT NULL"), struct("unit_price", "barkod")
    )
    groups = products.groupBy(*_EQUIVALENCE_KEY).agg(
        F.min("barkod").alias("group_barkod"),
        count("*").alias("group_size"),
        F.min(price_sort_key)["barkod"].alias("cheapest_barkod"),
    )
    return salted_join(products, groups, _EQUIVALENCE_KEY, spread_by=["barkod"]).select(
        "site_id",
        "barkod",
        "strength",
        "dosage_form",
        "pack_size",
        "group_barkod",
        "group_size",
        "unit_price",
        "cheapest_barkod",
    )


def _build_presentation_struct(
    tokens: Column, strength_pos: Column, pack_pos: Column
) -> Column:
    strength = array_join(F.slice(tokens, strength_pos, pack_pos - strength_pos), "")
    return struct(
        translate(strength, f",{ascii_lowercase}", f".{ascii_uppercase}").alias(
            "strength"
        ),
        element_at(tokens, pack_pos).try_cast("int").alias("pack_size"),
        fold(array_join(F.slice(tokens, pack_pos + 1, size(tokens)), "")).alias(
            "dosage_form"
        ),
    )
