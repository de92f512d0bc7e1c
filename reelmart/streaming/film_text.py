"""Streaming sync of the film search table from the film changelog."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs.film_text import select_film_text, get_latest_effects
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder
from reelmart.sources.schema import FILM_TEXT
from reelmart.sources.tables import Source, open_tables
from reelmart.streaming.sink import PublishingSink


def film_text_sync_stream(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    null_safe: bool = False,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update `film_text` to match `film_text_sync` on the changes seen so far.

    The streaming state holds the latest upsert or delete for each changed film id, so a late or
    duplicate change cannot overwrite a newer one.
    """
    db = open_tables(spark, source)
    effects = get_latest_effects(
        db.stream("film_changes", files_per_batch), null_safe
    ).drop("seq")
    sink = PublishingSink(OutputFolder(spark, output), _apply_film_text_changes)
    sink.seed({"film_text": select_film_text(db.film)})
    return sink.run(effects, interval, "update")["film_text"]


def _apply_film_text_changes(effects: DataFrame, draft: DraftVersion) -> None:
    draft.patch("film_text", effects, FILM_TEXT.key)
