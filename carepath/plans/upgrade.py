"""What changes for an older site when it moves from the archived rules to the current program."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.merge import KEYS
from carepath.plans import mental_health as MH
from carepath.plans.context import JobContext, open_context
from carepath.plans.kept import KeptState
from carepath.plans.runs import archived_tracker, merge_legacy_program, recompute
from carepath.session import job_store_dir
from carepath.sources.schemas import TABLES
from carepath.sources.tracker import DE, PI, PSI, Tracker

#: Results that both the archived rules and the current program write to closures.
SHARED_RESULTS = [MH.DIAGNOSIS, MH.LENGTH_OF_INTERVENTION, MH.FOLLOWUPS, MH.CONSULTATIONS]


def enrolled(site: Tracker, program_id: int) -> Tracker:
    """A site without an enrollment table, with every case that has events enrolled in one program."""
    known = {PI: F.col(PI), "programid": F.lit(program_id), "deleted": F.lit(False)}
    cases = site.programstageinstance.select(PI).distinct().select(
        *(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["programinstance"]))
    return site.with_tables(programinstance=cases)


def differing_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells whose text differs or that only one side has.

    ``change`` is ``added``, ``removed`` or ``changed``.  A cell that becomes or stops
    being NULL has changed; two NULLs are equal.
    """
    sides = [rows.select(*KEYS, F.struct("value").alias(name)) for name, rows in (("old", old), ("new", new))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (sides[0].join(sides[1], KEYS, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*KEYS, F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
                    change.alias("change")))


def upgrade_site(state: KeptState, ctx: JobContext, site: Tracker) -> DataFrame:
    """Merge the archived rules' results, then the current program's; returns what the second merge changed.

    Only the results of both are compared, on every closure of the site.
    """
    program = MH.mental_health_program(ctx.ids)
    merge_legacy_program(state, ctx, site)
    run = state.begin(program.name)
    recompute(run, replace(ctx, tracker=site), program)
    run.finish(ctx.run_ts_text)

    results = [ctx.element(code) for code in SHARED_RESULTS]
    closures = site.events([ctx.closure]).select(PSI)
    # Picked out at the source: no filter passes the join that lays kept cells over it.
    cells = site.trackedentitydatavalue.where(F.col(DE).isin(results)).join(closures, PSI, "left_semi")
    narrow = site.with_tables(trackedentitydatavalue=cells)
    old, new = (state.over(narrow, without, closures).values(results) for without in (program.name, None))
    return differing_cells(old, new)


def rules_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """Stored results that change when an older site moves to the current program."""
    ctx = open_context(spark, root)
    site = enrolled(archived_tracker(spark, root, ctx.tracker), ctx.program_id)
    return upgrade_site(KeptState(spark, f"{job_store_dir(spark, 'rules_upgrade')}/upgraded-site"), ctx, site)
