"""Model-independent evaluators of scored and clustered tables.

Every evaluator takes a DataFrame with the columns it names (``label``,
``prediction``, a probability, a cluster id, a feature array) and works
for any model that produced them.  All are aggregates or projections that
Spark runs in parallel; shares of a total are taken over the aggregated
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import presets as P
from cohortlens.functions.labels import accuracy_status, class_text, silhouette_status
from cohortlens.operators.summaries import share_of_total


def with_class_texts(scored: DataFrame, truth_texts=P.CVD_TRUTH_TEXT,
                     prediction_texts=P.PREDICTION_TEXT, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Add readable ``label_text`` and ``prediction_text`` (class 0 is "low")."""
    return scored.withColumns({
        "label_text": class_text(label, truth_texts),
        "prediction_text": class_text(prediction, prediction_texts),
    })


def positive_probability(probability: Column | str) -> Column:
    """Probability of class 1 as FLOAT, from a probability vector, an array,
    or a plain number."""
    c = F.col(probability) if isinstance(probability, str) else probability
    return c.cast("float")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy (share with prediction = label) and its grade."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )
    return agg.select("rows", "accuracy", accuracy_status(F.col("accuracy")).alias("status"))


def label_rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE of hard predictions, one minus it, and the grade of one minus it."""
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = scored.agg(F.sqrt(F.avg(diff * diff)).alias("rmse"))
    one = (F.lit(1.0) - F.col("rmse")).alias("one_minus_rmse")
    return agg.select("rmse", one).select(
        "rmse", "one_minus_rmse", accuracy_status(F.col("one_minus_rmse")).alias("status"))


def confusion_matrix(texts: DataFrame) -> DataFrame:
    """Count and share of every (label_text, prediction_text) that occurs."""
    g = texts.groupBy("label_text", "prediction_text").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(g, "count", "percentage")


def risk_summary(texts: DataFrame) -> DataFrame:
    """Count and share of every predicted class text."""
    g = texts.groupBy("prediction_text").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(g, "count", "percentage")


def misclassified(scored: DataFrame, cols: list[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Rows whose prediction differs from the truth (numeric comparison)."""
    return scored.filter(F.col(label) != F.col(prediction)).select(*cols)


def prediction_table(scored: DataFrame, cols: list[str]) -> DataFrame:
    """Row-level export view; a column named twice is kept once."""
    return scored.select(*list(dict.fromkeys(cols)))


def preview(scored: DataFrame, cols: list[str], n: int = 10, key: str = "record_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key`` - a repeatable quick look
    (a top-n: each task keeps n rows, then one task merges them)."""
    return scored.select(*cols).orderBy(key).limit(n)


def accuracy_by_group(scored: DataFrame, by: str = "lifestyle_group", label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Per group: rows, accuracy, false-positive and false-negative rates."""
    y, p = F.col(label), F.col(prediction)
    g = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.count_if((p == 1) & (y == 0)).alias("_fp"),
        F.count_if(y == 0).alias("_neg"),
        F.count_if((p == 0) & (y == 1)).alias("_fn"),
        F.count_if(y == 1).alias("_pos"),
    )
    return g.select(
        by, "rows", "accuracy",
        F.try_divide(F.col("_fp").cast("double"), F.col("_neg")).alias("false_positive_rate"),
        F.try_divide(F.col("_fn").cast("double"), F.col("_pos")).alias("false_negative_rate"),
    )


def cluster_names(k: int, names: list[str] | None = None) -> list[str]:
    """Caller's names per cluster id, defaulting to 'cluster <id>'."""
    names = list(names or [])
    return [names[i] if i < len(names) else f"cluster {i}" for i in range(k)]


def label_clusters(df: DataFrame, names: list[str], cluster: str = "cluster",
                   out: str = "cluster_label") -> DataFrame:
    """Add the name of each row's cluster id (ids beyond the list get 'cluster <id>')."""
    expr = F.concat(F.lit("cluster "), F.col(cluster).cast("string"))
    for i, name in reversed(list(enumerate(names))):
        expr = F.when(F.col(cluster) == i, F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def cluster_summary(assigned: DataFrame, cluster: str = "cluster",
                    label: str = "cluster_label") -> DataFrame:
    """Count and share of rows per cluster id and name; empty clusters absent."""
    g = assigned.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(g, "count", "percentage")


def silhouette(df: DataFrame, features: str = "z", cluster: str = "cluster") -> DataFrame:
    """Mean squared-Euclidean silhouette of a cluster assignment, and its grade.

    Uses the identity  mean_{y in K} |x - y|^2 = |x|^2 + E_K|y|^2 - 2 x . E_K[y],
    so one aggregate gives per-cluster counts, mean vectors and mean squared
    norms (k rows, model-sized) and one projection scores every row; no pair
    of rows is ever formed.  For x in cluster C of size n: a is the mean over
    the other n - 1 members, b the smallest mean over another non-empty
    cluster, s = (b - a) / max(a, b), and s = 0 when n = 1.  With fewer than
    two non-empty clusters it is null and graded 'weak'.
    """
    x = F.col(features)
    norm2 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v * v)
    dim_row = df.select(F.size(x).alias("d")).filter("d >= 0").limit(1).collect()
    dim = dim_row[0]["d"] if dim_row else 0
    stats = (
        df.groupBy(cluster)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(norm2).alias("m2"),
            *[F.avg(x[i]).alias(f"mu{i}") for i in range(dim)],
        )
        .orderBy(cluster)
        .collect()
    )
    spark = df.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(None, "weak")], "silhouette double, status string")

    def mean_dist(row) -> Column:
        dot = None
        for i in range(dim):
            term = x[i] * F.lit(float(row[f"mu{i}"]))
            dot = term if dot is None else dot + term
        return norm2 + F.lit(float(row["m2"])) - F.lit(2.0) * dot

    own = F.col(cluster)
    a = None
    b = None
    n_own = None
    for row in stats:
        k, n = row[cluster], int(row["n"])
        d = mean_dist(row)
        inside = own == F.lit(k)
        a_k = d * F.lit(n / (n - 1)) if n > 1 else F.lit(0.0)
        a = F.when(inside, a_k) if a is None else a.when(inside, a_k)
        n_own = F.when(inside, F.lit(n)) if n_own is None else n_own.when(inside, F.lit(n))
        other = F.when(~inside, d)
        b = other if b is None else F.least(b, other)
    scored = df.select(a.alias("_a"), b.alias("_b"), n_own.alias("_n"))
    denom = F.greatest(F.col("_a"), F.col("_b"))
    s = F.when(F.col("_n") <= 1, F.lit(0.0)).when(denom == 0, F.lit(0.0)).otherwise(
        (F.col("_b") - F.col("_a")) / denom)
    agg = scored.agg(F.avg(s).alias("silhouette"))
    return agg.select("silhouette", silhouette_status(F.col("silhouette")).alias("status"))


__all__ = [
    "accuracy",
    "accuracy_by_group",
    "cluster_names",
    "cluster_summary",
    "confusion_matrix",
    "label_clusters",
    "label_rmse",
    "misclassified",
    "positive_probability",
    "prediction_table",
    "preview",
    "risk_summary",
    "silhouette",
    "with_class_texts",
]
