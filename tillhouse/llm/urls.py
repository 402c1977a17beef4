"""URL filtering for web pages: explicit rules first, then logistic regression on character n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.placement import cached

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 17

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[Rule] = (),
    threshold: float = 0.75,
    max_examples: int = 100_000,
) -> DataFrame:
    """Classify each row by ``url``, adding ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence, with ties resolved in favour of ``block``. If no rule matches, the
    page is blocked when ``block_score`` is at least ``threshold``. The model is trained on at most ``max_examples``
    distinct rows of ``examples``, which has ``url`` and boolean ``blocked``. Examples containing nulls are
    ignored, and if none remain the score is 0. Pages are scored without a shuffle.

    A URL that is null or lacks ``://`` gets an empty host and path. Long URLs are not truncated, duplicate rows
    are preserved, and other columns pass through unless they share a name with an output column.
    """
    parsed = pages.drop("block_score").withColumns(_parse_host_and_path(F.col("url")))
    features = _with_hashed_ngrams(
        parsed.select(F.struct("*").alias("page"), "host", "path")
    )
    scored = _with_block_score(features, examples, max_examples).select(
        "page.*", "block_score"
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in conditions),
                F.lit(None).cast("string"),
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in conditions),
                model_verdict,
            ),
        }
    )


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _with_hashed_ngrams(df: DataFrame) -> DataFrame:
    """Add ``features``, a binary vector of hashed n-grams, with separate namespaces for the host and the path."""

    def extract_ngrams(url_part: str) -> Column:
        # Normalize delimiters to dots so a word yields the same n-grams in any position.
        padded = F.regexp_replace(
            F.concat(F.lit("."), ascii_lower(F.col(url_part)), F.lit(".")),
            "[-_/.]+",
            ".",
        )
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
            for length in NGRAM_SIZES
        ]
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.concat(F.lit(f"{url_part} "), ngram)
        )

    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, binary=True, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(
        df.withColumn("grams", F.concat(extract_ngrams("host"), extract_ngrams("path")))
    )


def _with_block_score(
    features: DataFrame, examples: DataFrame, max_examples: int
) -> DataFrame:
    labelled = (
        examples.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample = labelled.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    with cached(
        _with_hashed_ngrams(
            sample.withColumns(_parse_host_and_path(F.col("url")))
        ).select("features", "label")
    ) as train_df:
        if train_df.isEmpty():
            return features.withColumn("block_score", F.lit(0.0))
        model = LogisticRegression(
            regParam=0.003, standardization=False, maxIter=30, tol=1e-3
        ).fit(train_df)
    return model.transform(features).withColumn(
        "block_score", vector_to_array(F.col("probability"))[1]
    )
