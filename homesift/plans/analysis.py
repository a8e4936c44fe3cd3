"""What drives logerror: correlations, Pearson tests and distribution summaries of the
prepared home sales and of the labelled train sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset
from homesift.operators import stats, summaries
from homesift.plans.clustering import clustered
from homesift.plans.extract import EXTRACT_SQL, saved_extract
from homesift.plans.prepare import PREPARED_SQL, prepared
from homesift.plans.samples import split, train_of

TEST_PAIRS = [("bathroomcnt", "bedroomcnt"), ("sq_ft", "logerror"), ("taxval_sqft", "logerror")]
SCATTER_PAIRS = [("bedroomcnt", "bathroomcnt"), ("bedroomcnt", "sq_ft"), ("bathroomcnt", "sq_ft")]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric prepared columns, pairwise complete."""
    return stats.correlation_matrix(prepared(spark, tables_dir), preset.NUMERIC_COLUMNS)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|r| of each numeric column with logerror, ranked from strongest."""
    return stats.target_correlations(prepared(spark, tables_dir), preset.NUMERIC_COLUMNS, preset.TARGET)


def pearson_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson tests of bathrooms with bedrooms, area and value per square foot with logerror."""
    return stats.pearson_tests(prepared(spark, tables_dir), TEST_PAIRS)


def feature_pearson_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson test of every numeric feature against logerror."""
    pairs = [(c, preset.TARGET) for c in preset.NUMERIC_COLUMNS if c != preset.TARGET]
    return stats.pearson_tests(prepared(spark, tables_dir), pairs)


def logerror_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.density_histogram(prepared(spark, tables_dir), preset.TARGET)


def logerror_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.kernel_density(prepared(spark, tables_dir), preset.TARGET)


def approx_logerror_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.kernel_density(prepared(spark, tables_dir), preset.TARGET, prebin=True)


def mean_logerror_by_bathrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.bootstrap_mean_ci(prepared(spark, tables_dir), "bathroomcnt", preset.TARGET)


def mean_logerror_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.bootstrap_mean_ci(prepared(spark, tables_dir), "bedroomcnt", preset.TARGET)


def county_logerror_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of logerror per county of the prepared home sales: where the estimate errs most."""
    return summaries.grouped_summary(prepared(spark, tables_dir), "county", preset.TARGET)


def logerror_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of logerror per month of the sale date in the extract: does the estimate drift?"""
    rows = saved_extract(spark, tables_dir).select(
        F.date_format("transactiondate", "yyyy-MM").alias("sale_month"), preset.TARGET
    )
    return summaries.grouped_summary(rows, "sale_month", preset.TARGET)


def county_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of logerror across counties on train: does location alone explain error?"""
    train = train_of(split(spark, tables_dir))
    return stats.anova(train, "county", preset.TARGET).select(
        F.col("groups").alias("k"), "n", "ssb", "ssw", "f_stat", "p_value", "reject"
    )


def cluster_logerror_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.shared_histogram(train_of(clustered(spark, tables_dir)), "cluster_BedBath", preset.TARGET)


def box_stats_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.box_stats(train_of(clustered(spark, tables_dir)), "cluster_BedBath", preset.TARGET)


def cluster_scatter_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned joint distributions of rooms and area on train, per bed-bath-area cluster."""
    out = summaries.binned_pairs(
        train_of(clustered(spark, tables_dir)), SCATTER_PAIRS, 50, group="cluster_BedBathSqft", mean_of=preset.TARGET
    )
    return out.select("x_col", "y_col", "x_bin", "y_bin", "cluster_BedBathSqft", "count", "mean_logerror")


def pair_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairwise joint distributions of the numeric columns, histograms on the diagonal."""
    rows = prepared(spark, tables_dir)
    columns = sorted(preset.NUMERIC_COLUMNS)
    off = summaries.column_pair_bins(rows, columns, 20)
    diag = summaries.column_histograms(rows, columns, 20).select(
        F.col("col").alias("col_a"), F.col("col").alias("col_b"),
        F.col("bin").alias("bin_a"), F.col("bin").alias("bin_b"), F.col("count").cast("bigint").alias("count"),
    )
    return off.select("col_a", "col_b", "bin_a", "bin_b", "count").unionByName(diag)


def geo_scatter_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean logerror on a 50 x 50 grid of longitude and latitude."""
    out = summaries.binned_pairs(
        prepared(spark, tables_dir), [("longitude", "latitude")], 50, mean_of=preset.TARGET,
        names=("x_col", "y_col", "lon_bin", "lat_bin"),
    )
    return out.select("lon_bin", "lat_bin", "count", "mean_logerror")


def _correlation_matrix_sql(columns=preset.NUMERIC_COLUMNS) -> str:
    """Every ordered pair over its pairwise-complete rows; r null when n < 2 or a side is constant."""
    both = lambda a, b: f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    pairs = [(a, b) for a in columns for b in columns]
    aggs = ",\n  ".join(
        f"COUNT(*) {both(a, b)} AS n{i}, corr({a}, {b}) AS r{i}, "
        f"var_pop({a}) {both(a, b)} AS va{i}, var_pop({b}) {both(a, b)} AS vb{i}"
        for i, (a, b) in enumerate(pairs)
    )
    rows = "\nUNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, n{i} AS n, "
        f"CASE WHEN n{i} >= 2 AND va{i} > 0 AND vb{i} > 0 THEN {'1.0' if a == b else f'r{i}'} END AS r FROM moments"
        for i, (a, b) in enumerate(pairs)
    )
    return f"WITH prepared_rows AS ({PREPARED_SQL}),\nmoments AS (SELECT\n  {aggs}\nFROM prepared_rows)\n{rows}"


# Pearson r of every ordered pair of numeric prepared columns on pairwise-complete rows.
CORRELATION_MATRIX_SQL = _correlation_matrix_sql()


def _target_correlations_sql(columns=preset.NUMERIC_COLUMNS, target=preset.TARGET) -> str:
    pairs = _correlation_matrix_sql(columns)
    return (
        f"SELECT col_a AS \"column\", n, abs(r) AS abs_r, "
        f"CAST(ROW_NUMBER() OVER (ORDER BY abs(r) DESC NULLS LAST, col_a) AS INTEGER) AS rank "
        f"FROM ({pairs}) pairs WHERE col_b = '{target}'"
    )


# |r| of each numeric prepared column with logerror, ranked from strongest.
TARGET_CORRELATIONS_SQL = _target_correlations_sql()


# Count, mean, sample std, extremes and linearly interpolated quartiles of logerror per county.
COUNTY_LOGERROR_SUMMARY_SQL = (
    f"WITH prepared_rows AS ({PREPARED_SQL})\n"
    "SELECT county, COUNT(*) AS n, AVG(logerror) AS mean, STDDEV_SAMP(logerror) AS std, "
    "MIN(logerror) AS min, quantile_cont(logerror, 0.25) AS q25, quantile_cont(logerror, 0.5) AS q50, "
    "quantile_cont(logerror, 0.75) AS q75, MAX(logerror) AS max FROM prepared_rows "
    "WHERE county IS NOT NULL AND logerror IS NOT NULL GROUP BY county"
)


# Count, mean, sample std, extremes and linearly interpolated quartiles of logerror per sale month.
LOGERROR_BY_SALE_MONTH_SQL = (
    f"WITH extract_rows AS ({EXTRACT_SQL})\n"
    "SELECT strftime(transactiondate, '%Y-%m') AS sale_month, COUNT(*) AS n, AVG(logerror) AS mean, "
    "STDDEV_SAMP(logerror) AS std, MIN(logerror) AS min, quantile_cont(logerror, 0.25) AS q25, "
    "quantile_cont(logerror, 0.5) AS q50, quantile_cont(logerror, 0.75) AS q75, MAX(logerror) AS max "
    "FROM extract_rows WHERE transactiondate IS NOT NULL AND logerror IS NOT NULL "
    "GROUP BY strftime(transactiondate, '%Y-%m')"
)
