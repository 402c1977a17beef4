"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression."""

import string
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import sample_labelled_texts
from tillhouse.llm.lexicon import (
    SEED_STEMS,
    StemFinder,
    build_candidate_examples,
    select_stems,
    normalize,
)
from tillhouse.operators.placement import materialize, release
from tillhouse.sources.tables import table_from_rows

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = frozenset(
    f"{word} "
    for word in "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()
)

# Minimum score at which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.7
NUM_FOLDS = 5

_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()


class Features(NamedTuple):
    """Model input features for one text. Densities are per word, rates are per byte."""

    evidence: float
    evidence_density: float
    lexicon_hits: float
    lexicon_density: float
    insult_density: float
    heaviest_stem: float
    second_person_proximity: float
    capital_rate: float
    punctuation_rate: float
    exclamation_rate: float
    obfuscation_rate: float


class FeatureExtractor:
    """Extracts text features using a lexicon of weighted stems."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._lexicon = lexicon
        self._finder = StemFinder(SECOND_PERSON_PRONOUNS | set(lexicon))

    def read(self, text: bytes) -> Features:
        normalized, num_obfuscations = normalize(text.decode(errors="replace"))
        matches = self._finder.find(normalized)
        hits = {offset: stem for offset, stem in matches if stem in self._lexicon}
        weights = [self._lexicon[stem] for stem in hits.values()]
        pronoun_offsets = [
            offset for offset, stem in matches if stem in SECOND_PERSON_PRONOUNS
        ]
        distances = (
            [_distance_to_nearest(offset, pronoun_offsets) for offset in hits]
            if pronoun_offsets
            else []
        )
        num_words = max(len(normalized.split()), 1)
        num_bytes = max(len(text), 1)
        return Features(
            evidence=sum(weights),
            evidence_density=sum(weights) / num_words,
            lexicon_hits=len(hits),
            lexicon_density=len(hits) / num_words,
            insult_density=sum(stem in SEED_STEMS for stem in hits.values())
            / num_words,
            heaviest_stem=max(weights, default=0),
            second_person_proximity=1 / (1 + min(distances)) if distances else 0,
            capital_rate=(len(text) - len(text.translate(None, _CAPITALS))) / num_bytes,
            punctuation_rate=(len(text) - len(text.translate(None, _PUNCTUATION)))
            / num_bytes,
            exclamation_rate=text.count(b"!") / num_bytes,
            obfuscation_rate=num_obfuscations / num_bytes,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If all labels were equal, ``trees`` is None and every text scores ``toxic_share``."""

    toxic_share: float
    lexicon: Mapping[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic. No other column affects the score.

        Null and empty texts are scored as texts with no words. Duplicate rows are preserved, and other columns pass
        through, except that an existing ``score`` is overwritten. Does not shuffle.
        """
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.toxic_share))
        features = _extract_features(F.col("text"), F.lit(0), [self.lexicon])
        features_df = documents.drop("score").select(
            F.struct("*").alias("document"), features.alias("features")
        )
        return self.calibration.transform(
            _with_raw_score(self.trees, features_df)
        ).select("document.*", "score")


def held_out() -> Column:
    """Return a predicate for the third of ``doc_id`` values that are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000, trees: int = 15
) -> ToxicityModel:
    """Train a model on at most ``max_labelled`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    A lexicon overfits the texts it was built from, so features are computed out of fold: each text uses the
    lexicon built from the other folds. One fold is also held out from the trees for calibration.
    Identical texts share a fold. If there are no labelled documents, every score is 0.
    """
    spark = documents.sparkSession
    labelled = sample_labelled_texts(
        documents, labels, "toxic", max_labelled
    ).withColumn("text", F.make_valid_utf8("text"))
    texts = materialize(
        labelled.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    toxic_share = texts.agg(F.avg("label")).first()[0] or 0.0
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)
    examples = build_candidate_examples(texts, toxic_share)
    lexicons = [
        select_stems([example for example in examples if example.fold != fold])
        for fold in range(NUM_FOLDS)
    ]
    features_df = materialize(
        texts.select(
            "label",
            "fold",
            _extract_features("text", "fold", lexicons).alias("features"),
        )
    )

    # A single sorted partition makes the model independent of input partitioning. It holds at most
    # max_labelled narrow rows.
    sorted_df = features_df.coalesce(1).sortWithinPartitions(
        vector_to_array(F.col("features")), "label"
    )
    can_hold_out_fold = (
        len({example.toxic for example in examples if example.fold}) == 2
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    gbt_model = gbt.fit(
        sorted_df.filter("fold > 0") if can_hold_out_fold else sorted_df
    )
    # Anchor points at 0 and 1 keep the calibration sensible when its fold is missing a class.
    anchors = table_from_rows(
        spark, [(0.0, 0.0), (1.0, 1.0)], "raw_score double, label double"
    )
    calibration_df = (
        _with_raw_score(gbt_model, sorted_df.filter("fold = 0"))
        .select("raw_score", "label")
        .union(anchors)
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", predictionCol="score"
    ).fit(calibration_df.coalesce(1))
    release(texts, features_df)
    return ToxicityModel(toxic_share, select_stems(examples), gbt_model, calibration)


def _extract_features(
    text: Column | str,
    lexicon_index: Column | str,
    lexicons: Sequence[Mapping[str, float]],
) -> Column:
    """Compute the feature vector of each text using the lexicon at ``lexicon_index``."""

    @F.arrow_udf("array<double>")
    def featurize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        extractors = [FeatureExtractor(lexicon) for lexicon in lexicons]
        for texts, lexicon_indices in batches:
            rows = zip(texts.cast(pa.large_binary()), lexicon_indices.to_pylist())
            yield pa.array(
                [extractors[i].read(text.as_py() or b"") for text, i in rows],
                pa.list_(pa.float64()),
            )

    return array_to_vector(featurize(text, lexicon_index))


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array(F.col("probability"))[1]
    )


def _distance_to_nearest(offset: int, sorted_offsets: list[int]) -> int:
    index = bisect(sorted_offsets, offset)
    return min(
        abs(other - offset) for other in sorted_offsets[max(index - 1, 0) : index + 1]
    )
