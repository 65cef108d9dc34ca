"""Prices per square metre of houses and flats. All medians and quartiles are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
    year,
)

from tierlake.functions.periods import lag_by_period
from tierlake.functions.times import month_number, month_start
from tierlake.operators.joins import join_dimension
from tierlake.operators.quantiles import exact_quantiles, outlier_fences
from tierlake.operators.ranking import rank_by_largest
from tierlake.plans.lineage import materialize

HOME_TYPES = ("house", "flat")
MARKET_KEYS = ("department", "property_type")
# Prevents floating-point error from flagging a price exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-6

_MEDIAN_COLUMN = "median_price_per_m2"


def unit_price() -> Column:
    """Return the price per square metre, or null unless the built area is positive."""
    return when(col("built_area") > 0, col("price") / col("built_area"))


def filter_homes(transfers_df: DataFrame) -> DataFrame:
    """Filter to houses and flats with a positive built area and add ``price_per_m2``."""
    is_home = col("property_type").isin(*HOME_TYPES) & (col("built_area") > 0)
    return transfers_df.filter(is_home).withColumn("price_per_m2", unit_price())


def prices_by_commune(transfers_df: DataFrame) -> DataFrame:
    """Compute house and flat transfer counts, and mean and median unit prices, per commune."""
    homes_df = transfers_df.filter(
        col("property_type").isin(*HOME_TYPES) & col("commune").isNotNull()
    )
    sums = {
        "transfers": lit(1),
        "priced_transfers": unit_price().isNotNull().cast("int"),
        "unit_price_sum": unit_price(),
    }
    group_by = ["department", "commune"]
    mean_price = (col("unit_price_sum") / col("priced_transfers")).alias(
        "mean_price_per_m2"
    )
    return exact_quantiles(
        homes_df, group_by, unit_price(), {_MEDIAN_COLUMN: 0.5}, sums
    ).select(*group_by, "transfers", "priced_transfers", mean_price, _MEDIAN_COLUMN)


def department_ranking(transfers_df: DataFrame) -> DataFrame:
    """Rank departments by median unit price per home type, with the ratio to the overall median."""
    # Duplicate each home under a null department to compute the rollup across all departments.
    rollup_df = filter_homes(transfers_df).withColumn(
        "department", explode(array("department", lit(None)))
    )
    group_by = ["property_type", "department"]
    medians_df = exact_quantiles(
        rollup_df,
        group_by,
        col("price_per_m2"),
        {_MEDIAN_COLUMN: 0.5},
        {"homes": lit(1)},
    )
    is_overall = col("department").isNull()
    overall_median = F.max(when(is_overall, col(_MEDIAN_COLUMN))).over(
        Window.partitionBy("property_type")
    )
    price_rank = rank_by_largest(_MEDIAN_COLUMN, ["property_type"]).alias("price_rank")
    return (
        medians_df.withColumn("ratio_to_overall", col(_MEDIAN_COLUMN) / overall_median)
        .filter(~is_overall)
        .select(*medians_df.columns, price_rank, "ratio_to_overall")
    )


def monthly_price_trends(transfers_df: DataFrame) -> DataFrame:
    """Compute monthly sales and median unit price per department.

    Includes the month-over-month and year-over-year ratios of the median.
    """
    monthly_df = exact_quantiles(
        filter_homes(transfers_df).withColumn(
            "sale_month", month_start(col("sale_date"))
        ),
        ["department", "sale_month"],
        col("price_per_m2"),
        {_MEDIAN_COLUMN: 0.5},
        {"homes": lit(1), "total_price": col("price")},
    )

    def compute_price_ratio(lag_months: int) -> Column:
        month = month_number(col("sale_month"))
        return col(_MEDIAN_COLUMN) / lag_by_period(
            _MEDIAN_COLUMN, ["department"], month, lag_months
        )

    return monthly_df.withColumns(
        {
            "total_price": col("total_price").cast("decimal(24,2)"),
            "month_ratio": compute_price_ratio(1),
            "year_ratio": compute_price_ratio(12),
        }
    )


def flag_outliers(transfers_df: DataFrame) -> DataFrame:
    """Return each home with an ``is_outlier`` flag and the fences for its department and type.

    The input is scanned twice, so pass a stored table.
    """
    homes_df = filter_homes(transfers_df)
    price = col("price_per_m2")
    fences_df = materialize(outlier_fences(homes_df, MARKET_KEYS, price))
    distance_outside_fences = greatest(
        col("lower_fence") - price, price - col("upper_fence")
    )
    joined_df = join_dimension(homes_df, fences_df, MARKET_KEYS, "inner")
    return joined_df.withColumn("is_outlier", distance_outside_fences > FENCE_TOLERANCE)


def filter_outliers(flagged_df: DataFrame) -> DataFrame:
    """Return the homes marked as outliers by :func:`flag_outliers`."""
    return flagged_df.filter("is_outlier").select(
        "department",
        "commune",
        "property_type",
        "sale_date",
        "price",
        "built_area",
        "price_per_m2",
        "lower_fence",
        "upper_fence",
    )


def yearly_prices(flagged_df: DataFrame) -> DataFrame:
    """Compute the mean unit price per department, type and year, excluding flagged outliers."""
    inlier_price = when(~col("is_outlier"), col("price_per_m2"))
    return flagged_df.groupBy(*MARKET_KEYS, year("sale_date").alias("sale_year")).agg(
        count(inlier_price).alias("homes"),
        count_if("is_outlier").alias("outliers"),
        avg(inlier_price).alias("mean_price_per_m2"),
    )
