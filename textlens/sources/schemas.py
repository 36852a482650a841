"""Declared schemas of the input tables.

Reading with a declared schema keeps scans cheap (no inference) and lets a job
refuse files whose layout drifted.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(), "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A schema from ``name TYPE, ...`` text, built without a running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)

SUBMISSIONS = _schema(
    "submission_id BIGINT, user_handle STRING, thread_id BIGINT, "
    "submitted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, channel STRING, "
    "lang STRING, text STRING"
)
TRAINING_TEXTS = _schema(
    "text_id BIGINT, text STRING, label STRING, lang STRING, source STRING, "
    "labelled_at TIMESTAMP_NTZ"
)
PREDICTION_LOG = _schema(
    "eval_id BIGINT, run_name STRING, text_id BIGINT, label INT, prediction INT, "
    "score DOUBLE, scored_at TIMESTAMP_NTZ"
)
REVIEW_FACTS = _schema(
    "record_id BIGINT, product_category STRING, store_region STRING, device STRING, "
    "verified BOOLEAN, stars INT, price_eur DOUBLE, helpful_votes BIGINT, "
    "review_chars INT, posted_on DATE, recommend STRING"
)
REGRESSION_FITS = _schema(
    "fit_id BIGINT, model_name STRING, record_id BIGINT, label DOUBLE, fitted DOUBLE"
)
SUBMISSION_LABELS = _schema("submission_id BIGINT, label STRING, reader STRING, labelled_at TIMESTAMP_NTZ")
LEMMA_DICT = _schema("form STRING, lemma STRING, tag STRING, rank INT")
WORD_LISTS = _schema("list_name STRING, lang STRING, word STRING")
POLARITY_WORDS = _schema("term STRING, polarity STRING, weight DOUBLE")
DOCUMENTS = _schema(
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS = _schema("doc_id BIGINT, quality INT, toxic INT")

SCHEMAS: dict[str, StructType] = {
    "submissions": SUBMISSIONS,
    "training_texts": TRAINING_TEXTS,
    "prediction_log": PREDICTION_LOG,
    "review_facts": REVIEW_FACTS,
    "regression_fits": REGRESSION_FITS,
    "submission_labels": SUBMISSION_LABELS,
    "lemma_dict": LEMMA_DICT,
    "word_lists": WORD_LISTS,
    "polarity_words": POLARITY_WORDS,
    "documents": DOCUMENTS,
    "labels": LABELS,
}
