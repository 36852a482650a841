"""Helpers shared by the query jobs: table access, the trained-model registry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.lexicon import Lemmatizer, StopWords
from textlens.operators.sentiment import SentimentModel
from textlens.session import work_dir
from textlens.sources.tables import read_table, stored_files, table_path


def table(spark: SparkSession, data_dir: str, name: str, *, check: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, check=check)


def distinct_submissions(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per submission_id (rows sharing an id are exact copies)."""
    df = table(spark, data_dir, "submissions")
    if cols:
        df = df.select("submission_id", *[c for c in cols if c != "submission_id"])
    return df.dropDuplicates(["submission_id"])


def normalized_user(col: str = "user_handle") -> Column:
    return F.lower(F.trim(F.col(col)))


def normalized_lang(col: str = "lang") -> Column:
    return F.coalesce(F.lower(F.trim(F.col(col))), F.lit("unknown"))


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """The English stop words."""
    return StopWords.load(table(spark, data_dir, "word_lists"), "stop", "en")


# Results that later jobs of a session use again, by session, folder and kind, each with
# the state of the files it was made from; changed files make it anew.
_MADE: dict[tuple, tuple[tuple, object]] = {}


def files_state(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """Number and fingerprint of the tables' files: their names, sizes and times of change."""
    state = []
    for name in names:
        files = stored_files(spark, table_path(data_dir, name))
        mark = F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
        state += tuple(files.agg(F.count(F.lit(1)), mark).first())
    return tuple(state)


def made_once(spark: SparkSession, data_dir: str, kind: tuple, names: tuple[str, ...], make: Callable):
    """What ``make()`` returned for the present files of the named tables."""
    key = (spark.sparkContext.applicationId, data_dir, *kind)
    state = files_state(spark, data_dir, *names)
    if key not in _MADE or _MADE[key][0] != state:
        _MADE[key] = (state, make())
    return _MADE[key][1]


def lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    """The reduced lemma dictionary of ``data_dir``, built once per session and state of its files."""
    return made_once(
        spark, data_dir, ("lemmas",), ("lemma_dict",),
        lambda: Lemmatizer.from_dictionary(table(spark, data_dir, "lemma_dict")),
    )


def sentiment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    max_n: int = 3,
    min_count: int = 2,
    top_k: int | None = None,
    clauses: bool = False,
) -> SentimentModel:
    """The model trained on ``training_texts``, saved once per session and state of the files.

    Later calls load the saved model instead of training again; a
    feature-selected model is derived from the full model's counts.
    """

    def make() -> str:
        path = work_dir(spark, "sentiment-model")
        if top_k is None:
            model = SentimentModel.train(
                table(spark, data_dir, "training_texts"),
                work_path=path,
                max_n=max_n,
                min_count=min_count,
                lemmatizer=lemmatizer(spark, data_dir),
                clauses=clauses,
            )
        else:
            # Feature selection needs only the full model's saved count table.
            base = sentiment_model(spark, data_dir, max_n=max_n, min_count=min_count, clauses=clauses)
            model = SentimentModel.from_counts(base.counts, base.spec, min_count=min_count, top_k=top_k)
        model.save(path)
        return path

    kind = ("model", max_n, min_count, top_k, clauses)
    return SentimentModel.load(spark, made_once(spark, data_dir, kind, ("training_texts", "lemma_dict"), make))


SCORED_COLUMNS = [
    "submission_id", "user_handle", "thread_id", "submitted_at", "received_at", "channel", "lang",
    "text",
]


def scored_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct submissions with the trained model's ``score`` and ``sentiment``.

    The scored table is written once per session and state of the files, so
    several reports over one table score each text only once.
    """

    def make() -> str:
        subs = table(spark, data_dir, "submissions").select(*SCORED_COLUMNS)
        path = work_dir(spark, "scored-distinct-submissions")
        # Copies go once the scores are joined: the rows then lie by id, and texts are shuffled only once.
        scored = sentiment_model(spark, data_dir).score(subs, "submission_id").dropDuplicates(["submission_id"])
        scored.write.parquet(path)
        return path

    names = ("submissions", "training_texts", "lemma_dict")
    return spark.read.parquet(made_once(spark, data_dir, ("scored",), names, make))
