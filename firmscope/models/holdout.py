"""Company-level train/test split and model evaluation on the holdout set."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, right, try_divide

HELD_OUT_SUFFIXES = ("0", "1")


def is_held_out() -> Column:
    """Flag a deterministic 20% of companies, keeping each company's establishments in one split."""
    return right("cnpj_basico", lit(1)).isin(*HELD_OUT_SUFFIXES)


def area_under_curve(df: DataFrame, score: Column, label_col: str) -> Column:
    """Return the ROC AUC as a scalar subquery, which is null unless both classes are present.

    Sorts the distinct scores, so `score` must have low cardinality, such as dates or binned
    probabilities.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        df.groupBy(score.alias("score"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("outranked", negatives_below)
        .agg(try_divide(F.sum(positives * col("outranked")), num_pairs))
        .scalar()
    )
