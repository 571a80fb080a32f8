"""Turning stored RFM rows (text) into clustering features.

The feed arrives as text in mixed forms. A feature is present when its text,
trimmed of spaces and tabs, is a signed decimal with an optional exponent, or
infinity; everything else (NULL, empty, NaN, N/A, '-', thousands separators,
letter suffixes, hexadecimal) is missing and drops the row. Repeated rows and
repeated customers stay separate points, as appended reruns leave them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight import FEATURES
from tillsight.functions.scalars import parse_number


def parsed_features(feed: DataFrame, features: Sequence[str] = FEATURES,
                    id_col: str = "customer_id") -> DataFrame:
    """The id and every feature read as a double (NULL when missing)."""
    return feed.select(F.col(id_col), *[parse_number(c).alias(c) for c in features])


def clean_features(feed: DataFrame, features: Sequence[str] = FEATURES,
                   id_col: str = "customer_id") -> DataFrame:
    """Rows whose features are all present, as doubles; a narrow filter that
    Spark fuses with the scan."""
    parsed = parsed_features(feed, features, id_col)
    present = F.lit(True)
    for c in features:
        present = present & F.col(c).isNotNull()
    return parsed.filter(present)


def feature_rejects(feed: DataFrame, features: Sequence[str] = FEATURES,
                    id_col: str = "customer_id") -> DataFrame:
    """Rows with a missing feature, untouched, with the names of the missing
    features in feature order."""
    flags = [F.when(parse_number(c).isNull(), F.lit(c)) for c in features]
    rejected = F.filter(F.array(*flags), lambda name: name.isNotNull())
    return (feed.select(F.col(id_col), *features, rejected.alias("rejected_features"))
            .filter(F.size("rejected_features") > 0))


def feature_vectors(clean: DataFrame, features: Sequence[str] = FEATURES,
                    id_col: str = "customer_id") -> DataFrame:
    """Each clean row's features, unscaled, as one ``array<double>``."""
    return clean.select(F.col(id_col), F.array(*[F.col(c) for c in features]).alias("features"))


def feature_stats(clean: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count, mean, population variance, minimum and maximum of each feature.

    One global aggregate (partial per task) computes all of them; a
    ``stack`` then turns the single row into one row per feature.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.var_pop(c).alias(f"{c}__var"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = clean.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__mean`, `{c}__var`, `{c}__min`, `{c}__max`" for c in features)
    return wide.selectExpr(
        f"stack({len(features)}, {rows}) as (feature, mean_value, population_variance, "
        "min_value, max_value)", "row_count"
    ).select("feature", "row_count", "mean_value", "population_variance", "min_value",
             "max_value")


def repeated_customers(feed: DataFrame, features: Sequence[str] = FEATURES,
                       id_col: str = "customer_id") -> DataFrame:
    """Customers held by more than one row, with their number of distinct
    feature-text triples (exact text; NULL equals NULL)."""
    triple = F.struct(*[F.col(c) for c in features])
    return (feed.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(triple).alias("distinct_rows"))
            .filter(F.col("row_count") > 1))
