"""DuckDB reference query for the final state of the latest prices table, used in tests."""

from rxlists.plans.shared_sql import PRICE_CTES

STREAM_LATEST_PRICES = f"""
WITH {PRICE_CTES}
SELECT DISTINCT ON (site_id, ilac_adi) site_id, ilac_adi, firma_adi, price, published_at
FROM prices WHERE ilac_adi IS NOT NULL AND price > 0 ORDER BY published_at DESC, row_idx"""
