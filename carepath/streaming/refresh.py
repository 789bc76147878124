"""Structured Streaming jobs over a feed of event changes.

The tracker's event table is read as a stream (a file source over the folder
where changed event rows land).  Two jobs are offered:

* :func:`run_change_feed` keeps the changes of each event, and
  :func:`feed_summary` counts per enrollment how many touched it.  The stream
  holds no state: copies are dropped in the summary, by event and stamp, so an
  edited event counts again and a row delivered twice doesn't.  Each batch's
  rows are written under a folder named by the batch id, so a replayed batch
  overwrites itself instead of adding rows.
* :func:`start_refresh` recomputes every touched enrollment of the
  program from its whole history in ``foreachBatch`` and merges the change
  set into a :class:`~carepath.plans.kept.KeptState`.  The run log names the
  batch, so one that was taken in before is skipped on replay.  The changes
  themselves are kept in folders by enrollment: a batch reads the versions of the
  events it touches and no others.  The job's own stamp raises are no changes.

Progress is checkpointed in the shared checkpoint folder, so a restarted
query resumes after the last completed batch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans import mental_health as MH
from carepath.plans.case_frame import program_enrollments
from carepath.plans.context import JobContext, open_context
from carepath.plans.kept import KeptState, keep_events
from carepath.plans.program import Program
from carepath.plans.runs import recompute
from carepath.session import fresh_output_dir, job_store_dir, path_is_file
from carepath.sources.schemas import EVENT_FEED, PROGRAMSTAGEINSTANCE
from carepath.sources.tracker import DE, PI, PSI, table_path


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts for ``source``.

    A folder is used as it is: every parquet file that lands in it is a new
    batch of rows.  A single extract file is streamed through a glob that
    matches only that file, since the source expects a folder or a glob.
    """
    if path_is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return source


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The event table as a stream of rows, with its declared schema."""
    reader = spark.readStream.schema(PROGRAMSTAGEINSTANCE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, source))


# ------------------------------------------------------------ change feed
def run_change_feed(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the feed; each event change lands in ``out_dir``."""
    rows = event_stream(spark, source, max_files_per_trigger).select(PSI, PI, "lastupdated")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="60 seconds")
    return writer.start()


def feed_summary(spark: SparkSession, out_dir: str, enrollments: DataFrame) -> DataFrame:
    """Per enrollment: distinct event rows seen and their newest stamp."""
    seen = spark.read.schema("programstageinstanceid bigint, programinstanceid bigint, "
                             "lastupdated timestamp_ntz, batch bigint").parquet(out_dir)
    seen = seen.dropDuplicates([PSI, "lastupdated"])
    return seen.join(enrollments, PI, "left_semi").groupBy(PI).agg(
        F.count(F.lit(1)).alias("changes"), F.max("lastupdated").alias("newest"))


def change_feed_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Individual-program enrollments touched by the event feed, with counts."""
    ctx = open_context(spark, root)
    base = fresh_output_dir(spark, "change_feed")
    query = run_change_feed(spark, table_path(root, "programstageinstance"), f"{base}/rows",
                            f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return feed_summary(spark, f"{base}/rows",
                        program_enrollments(ctx.tracker, ctx.program_id))


# ------------------------------------------------------- streaming refresh
def refresh_batch(state: KeptState, root: str, program: Program, batch: DataFrame, version: Column,
                  batch_token: str, ids=MH.DEFAULT_IDS) -> bool:
    """Take in a batch of event changes and recompute the program's cases that it touches.

    Returns False when the batch was taken in before (a replay).
    """
    if any(r.batch == batch_token for r in state.runs()):
        return False
    ctx = open_context(state.spark, root, ids)
    run = state.begin(program.name)
    changes = keep_events(run, batch, version)
    touched = changes.groupBy(PI).agg(F.count("*").alias("events"))
    processed = run.write("processed", touched.join(
        program_enrollments(ctx.tracker, ctx.program_id), PI, "left_semi"))
    events = state.event_states(processed, changes)
    ctx = replace(ctx, tracker=ctx.tracker.with_tables(programstageinstance=events))
    recompute(run, ctx, program, processed)
    run.finish(ctx.run_ts_text, batch=batch_token)
    return True


def start_refresh(changes: DataFrame, version: Column, state: KeptState, root: str, checkpoint: str,
                  available_now: bool = True, ids=MH.DEFAULT_IDS):
    """Start the refresh over a stream of event changes; every micro-batch is merged into ``state``.

    ``version`` orders the changes of one event.
    """
    program = MH.mental_health_program(ids)

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(state, root, program, batch, version, f"{checkpoint}#{batch_id}", ids)

    writer = changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finished(query) -> None:
    """Wait for a stream to end, and raise what went wrong in it."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def newest_stamp() -> Column:
    """Order of an event's versions where only its stamp tells them apart."""
    return F.unix_micros(F.col("lastupdated").cast("timestamp"))


def streaming_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep derived values current from the event table as a stream; enrollments recomputed."""
    folder = job_store_dir(spark, "streaming_refresh")
    state = KeptState(spark, folder)
    changes = event_stream(spark, table_path(root, "programstageinstance"))
    finished(start_refresh(changes, newest_stamp(), state, root, f"{folder}/checkpoint"))
    return state.rows("processed").select(PI).distinct()


# ------------------------------------------------------------ change files
def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered event changes as a stream: every file that lands in the folder is new."""
    reader = spark.readStream.schema(EVENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, source))


def program_results(state: KeptState, ctx: JobContext) -> DataFrame:
    """The cells that the program holds on to, as their text.

    Mean days between sessions are left out where the length of intervention is unknown:
    they would rest on a length that an earlier system stored.
    """
    cells = state.cells().where("action <> 'delete'").select(PSI, DE, "value")
    length, mean = (ctx.element(code) for code in (MH.LENGTH_OF_INTERVENTION, MH.MEAN_DAYS_BETWEEN))
    known = cells.where(F.col(DE) == length).select(PSI)
    return (cells.where(F.col(DE) != mean)
            .unionByName(cells.where(F.col(DE) == mean).join(known, PSI, "left_semi").select(cells.columns)))


def stream_replay(spark: SparkSession, root: str) -> DataFrame:
    """Results of the individual program after all change files have been taken in.

    Visits may be corrected, deleted, restored or back-dated, and older changes may come
    after newer ones.  A job that keeps its state resumes from its checkpoint.
    """
    folder = job_store_dir(spark, "stream_replay")
    state = KeptState(spark, folder)
    changes = feed_stream(spark, table_path(root, "event_feed"))
    finished(start_refresh(changes, F.col("changeid"), state, root, f"{folder}/checkpoint"))
    return program_results(state, open_context(spark, root))
