"""Maintain a table of each drug's latest known price."""

from pyspark.sql import DataFrame, SparkSession

from rxlists.functions.prices import PRICE_TYPE
from rxlists.operators.lists.prices import (
    DRUG_KEY,
    get_latest_prices,
    filter_priced_rows,
)
from rxlists.sources.scratch import materialize, new_scratch_path
from rxlists.sources.store import Store, StoredTable
from rxlists.sources.tables import stream_table
from rxlists.streaming.folding import Pace, run_micro_batches

LATEST_PRICES = StoredTable(
    "latest_prices",
    f"""site_id bigint, ilac_adi string, firma_adi string, price {PRICE_TYPE},
    published_at timestamp_ntz, row_idx bigint""",
    split_by="site_id div 10000",
    key=tuple(DRUG_KEY),
)


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each drug's latest price from the price stream, handling late-arriving editions."""
    priced = filter_priced_rows(
        stream_table(spark, data_dir, "price_rows", pace.files_per_batch)
    )
    store = run_micro_batches(
        "prices", priced, merge_prices, out_dir or new_scratch_path(spark), pace
    )
    return store.read(LATEST_PRICES).drop("row_idx")


def merge_prices(priced: DataFrame, store: Store) -> None:
    """Upsert each drug's latest price by edition and row position, regardless of arrival order."""
    batch_prices = materialize(get_latest_prices(priced))
    stored_prices = store.read(LATEST_PRICES, near=batch_prices.select(DRUG_KEY))
    store.commit(
        {LATEST_PRICES: get_latest_prices(stored_prices.unionByName(batch_prices))}
    )
