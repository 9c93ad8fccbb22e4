"""Item catalogue: parsed property lists, the item x property matrix, coverage,
rating and star classes, and a truncated SVD embedding.

The matrix is kept in long form (item, property, count); it is never pivoted
to a wide frame with one column per property. The SVD works on the
property x property Gram matrix, which Spark aggregates from the long form:
only that matrix (properties squared, a few hundred entries per side) and the
resulting right singular vectors reach the driver, and the projection of the
items back onto the vectors is a distributed join and sum.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slaterank.functions.kernels import split_pipe

# Rating properties with the score each stands for.
RATING_PROPERTIES = [
    ("r6", "Satisfactory Rating", 6),
    ("r7", "Good Rating", 7),
    ("r8", "Very Good Rating", 8),
    ("r9", "Excellent Rating", 9),
]

# Properties always attached to candidates, whatever their coverage.
FORCED_PROPERTIES = [
    "1 Star",
    "2 Star",
    "3 Star",
    "4 Star",
    "5 Star",
    "Satisfactory Rating",
    "Good Rating",
    "Very Good Rating",
    "Excellent Rating",
    "Business Centre",
    "Business Hotel",
    "Conference Rooms",
]


def parse_catalogue(items: DataFrame) -> DataFrame:
    """``property_list`` in stored order (repeats kept) and ``n_props``.

    NULL or empty properties give an empty list.
    """
    props = F.when(
        F.col("properties").isNull() | (F.col("properties") == ""),
        F.array().cast("array<string>"),
    ).otherwise(split_pipe("properties"))
    return items.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        props.alias("property_list"),
    ).withColumn("n_props", F.size("property_list").cast("int"))


def property_matrix(catalogue: DataFrame) -> DataFrame:
    """Long-form item x property counts: (item_id, property, cnt)."""
    exploded = catalogue.select("item_id", F.explode("property_list").alias("property"))
    return exploded.groupBy("item_id", "property").agg(
        F.count(F.lit(1)).cast("int").alias("cnt")
    )


def property_coverage(catalogue: DataFrame) -> DataFrame:
    """Total count of each property and its share of catalogue items.

    The denominator counts every catalogue row, including those without
    properties. It is one scalar, fetched with a single aggregate.
    """
    n_items = catalogue.count()
    exploded = catalogue.select(F.explode("property_list").alias("property"))
    counts = exploded.groupBy("property").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn(
        "coverage", (F.col("cnt") / F.lit(n_items)).cast("double") if n_items else F.lit(None)
    )


def selected_properties(catalogue: DataFrame, min_coverage: float = 0.2) -> list[str]:
    """The forced properties plus every one with coverage >= ``min_coverage``.

    The result is a vocabulary (a list of property names), small by nature.
    """
    common = [
        r["property"]
        for r in property_coverage(catalogue)
        .filter(F.col("coverage") >= min_coverage)
        .select("property")
        .collect()
    ]
    extra = sorted(p for p in common if p not in FORCED_PROPERTIES)
    return FORCED_PROPERTIES + extra


def rating_and_star(catalogue: DataFrame) -> DataFrame:
    """Rating flags r6..r9, mean rating and star class of each item.

    ``rating`` averages 6*r6 .. 9*r9 between the first and last nonzero value,
    interior zeros included ({6, 8} gives 14/3); -1 when there is none.
    ``star`` is the highest N with an 'N Star' property, else -1.
    """
    props = F.col("property_list")
    flags = {name: F.array_contains(props, p).cast("int") for name, p, _ in RATING_PROPERTIES}
    out = catalogue.select("item_id", *[c.alias(n) for n, c in flags.items()], props)
    values = [F.col(name) * score for name, _, score in RATING_PROPERTIES]
    present = [F.col(name) == 1 for name, _, _ in RATING_PROPERTIES]
    first = F.coalesce(*[F.when(p, F.lit(i)) for i, p in enumerate(present)])
    last = F.coalesce(*[F.when(p, F.lit(i)) for i, p in reversed(list(enumerate(present)))])
    total = values[0] + values[1] + values[2] + values[3]
    rating = F.when(first.isNull(), F.lit(-1.0)).otherwise(
        total.cast("double") / (last - first + 1)
    )
    star = F.coalesce(
        *[F.when(F.array_contains(props, f"{n} Star"), F.lit(n)) for n in range(5, 0, -1)],
        F.lit(-1),
    )
    return out.select(
        "item_id",
        *[F.col(n).cast("int") for n, _, _ in RATING_PROPERTIES],
        rating.cast("double").alias("rating"),
        star.cast("int").alias("star"),
    )


def _gram_matrix(matrix: DataFrame) -> tuple[list[str], np.ndarray]:
    """X^T X of the long-form matrix, aggregated on the cluster."""
    a = matrix.select("item_id", F.col("property").alias("pa"), F.col("cnt").alias("ca"))
    b = matrix.select("item_id", F.col("property").alias("pb"), F.col("cnt").alias("cb"))
    gram = (
        a.join(b, "item_id")
        .groupBy("pa", "pb")
        .agg(F.sum(F.col("ca") * F.col("cb")).alias("g"))
        .collect()
    )
    names = sorted({r["pa"] for r in gram})
    index = {p: i for i, p in enumerate(names)}
    g = np.zeros((len(names), len(names)))
    for r in gram:
        g[index[r["pa"]], index[r["pb"]]] = float(r["g"])
    return names, g


def svd_components(matrix: DataFrame, k: int = 10) -> tuple[list[str], np.ndarray]:
    """Right singular vectors of X for its ``k`` largest singular values.

    They are the top eigenvectors of the Gram matrix X^T X. Each vector's
    sign makes its largest-magnitude entry positive. Returns the property
    names and a (properties x k) array.
    """
    names, g = _gram_matrix(matrix)
    if not names:
        return names, np.zeros((0, k))
    evals, evecs = np.linalg.eigh(g)
    order = np.argsort(evals)[::-1][:k]
    v = evecs[:, order]
    for j in range(v.shape[1]):
        col = v[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            v[:, j] = -col
    if v.shape[1] < k:
        v = np.hstack([v, np.zeros((v.shape[0], k - v.shape[1]))])
    return names, v


def item_property_svd(
    spark: SparkSession, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Item embedding ``prop_svd_1..k`` = X . v_j, for every catalogue row.

    Items without properties get zeros. The vectors form a small table
    (properties x k) that is joined to the long matrix; the projection is a
    grouped sum on the cluster.
    """
    matrix = property_matrix(catalogue)
    names, v = svd_components(matrix, k)
    schema = T.StructType(
        [T.StructField("property", T.StringType())]
        + [T.StructField(f"v{j + 1}", T.DoubleType()) for j in range(k)]
    )
    rows = [(p, *[float(x) for x in v[i]]) for i, p in enumerate(names)]
    vectors = spark.createDataFrame(rows, schema)
    proj = (
        matrix.join(vectors, "property")
        .groupBy("item_id")
        .agg(
            *[
                F.sum(F.col("cnt") * F.col(f"v{j + 1}")).alias(f"prop_svd_{j + 1}")
                for j in range(k)
            ]
        )
    )
    zeros = {f"prop_svd_{j + 1}": F.coalesce(F.col(f"prop_svd_{j + 1}"), F.lit(0.0)) for j in range(k)}
    return catalogue.select("item_id").join(proj, "item_id", "left").withColumns(zeros)


def property_counts(catalogue: DataFrame, properties: list[str]) -> DataFrame:
    """(impression, counts): a map from each of ``properties`` that an item has to its count."""
    matrix = property_matrix(catalogue).filter(F.col("property").isin(*properties))
    return matrix.groupBy(item_key("item_id").alias("impression")).agg(
        F.map_from_entries(F.collect_list(F.struct("property", "cnt"))).alias("counts")
    )


def property_columns(catalogue: DataFrame, properties: list[str]) -> DataFrame:
    """Wide item table with one count column per selected property.

    The vocabulary is fixed by the caller, so the columns do not depend on
    which properties happen to appear in the data.
    """
    exploded = catalogue.select("item_id", F.explode("property_list").alias("property"))
    aggs = [
        F.sum((F.col("property") == p).cast("int")).cast("int").alias(property_column(p))
        for p in properties
    ]
    return exploded.groupBy("item_id").agg(*aggs)


def property_column(name: str) -> str:
    """Column name for a property: 'p' + the name with spaces as underscores."""
    return "p_" + "".join(c if c.isalnum() else "_" for c in name)


def item_key(col: str | Column = "item_id") -> Column:
    """Catalogue id as text, to match references and impressions."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
