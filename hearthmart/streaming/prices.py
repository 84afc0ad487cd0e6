"""Streaming jobs that monitor listing prices.

A stream cannot identify the last row of a file, so footers are only filtered out when they fail to parse.
"""

from pyspark.sql import DataFrame

from hearthmart.operators.aggregates import aggregate
from hearthmart.operators.joins import union_all
from hearthmart.plans.listings import listing_rows
from hearthmart.plans.sales import sales_rows
from hearthmart.streaming.output import StreamingTable, StreamOutput

_ZIP_MONTH = ["zip", "month"]


def maintain_price_matches(
    raw_sales: DataFrame, raw_listings: DataFrame, output: StreamOutput
) -> StreamingTable:
    """Track mean sale price against mean listing price for each ZIP and month present in both streams.

    A stream-stream join would keep every row in state and produce a Cartesian product per key. Aggregating the
    union of the streams keeps only a few values per key, and allows arbitrarily late data on either side.
    """
    price_dfs = [
        sales_rows(raw_sales)
        .selectExpr(*_ZIP_MONTH, "median_sale_price AS sold")
        .filter("sold > 0"),
        listing_rows(raw_listings)
        .selectExpr(*_ZIP_MONTH, "median_listing_price AS asked")
        .filter("asked > 0"),
    ]
    monthly_df = aggregate(
        union_all(price_dfs),
        _ZIP_MONTH,
        sale_rows="count(sold)",
        listing_rows="count(asked)",
        sale_price="avg(sold)",
        list_price="avg(asked)",
    )
    matched_df = monthly_df.filter("sale_rows > 0 AND listing_rows > 0")
    return output.upsert(
        "price_matches",
        matched_df.selectExpr("*", "sale_price / list_price AS price_ratio"),
        _ZIP_MONTH,
    )


def maintain_price_alerts(raw: DataFrame, output: StreamOutput) -> StreamingTable:
    """Maintain an alert for each ZIP and month whose listing price changed by at least 10% month over month.

    Each row supplies the price for its own month and the previous price for the next, so a revision updates both
    alerts. A retracted alert is stored with a null ``direction``.
    """
    prices_df = (
        listing_rows(raw)
        .selectExpr(*_ZIP_MONTH, "pos", "median_listing_price AS asked")
        .filter("asked > 0")
    )
    exploded_df = prices_df.selectExpr("*", "explode(array(0, 1)) AS ahead").selectExpr(
        "zip", "add_months(month, ahead) AS month", "ahead", "pos", "asked"
    )
    monthly_df = aggregate(
        exploded_df,
        _ZIP_MONTH,
        price="max_by(asked, if(ahead = 0, pos, NULL))",
        previous_price="max_by(asked, if(ahead = 1, pos, NULL))",
    )
    alerts_df = monthly_df.filter(
        "price IS NOT NULL AND previous_price IS NOT NULL"
    ).selectExpr(
        "*",
        """CASE WHEN 10 * abs(price - previous_price) >= previous_price
                THEN if(price > previous_price, 'up', 'down') END AS direction""",
    )
    return output.upsert(
        "price_alerts",
        alerts_df,
        _ZIP_MONTH,
        view=lambda df: df.filter("direction IS NOT NULL"),
    )
