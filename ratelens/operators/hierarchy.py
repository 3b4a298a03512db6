"""Panel settings and the ownership tree of panels (country -> bank -> portfolio).

Ancestry uses pointer jumping: every round each panel's pointer moves to its
pointer's pointer, so a chain of any length resolves in O(log length) joins,
each on the panel key. Rounds only rejoin panels that are not resolved yet,
and each round's state is checkpointed to the shared folder, which keeps the
lineage short and lets a lost executor recompute one round only.

A panel whose chain revisits a panel (a cycle, or a path into one) has no
root. After ``2^k`` jumps with ``2^k`` at least the number of unresolved
panels, the pointers of unresolved panels land exactly on the cycle members,
which is how cycle members are told apart from the paths leading into them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import ISO_DATE_PATTERN, squeeze_space, strip_space, strict_date
from ratelens.session import checkpoint_root

DEFAULT_START = date(2010, 1, 1)


def panel_parameters(panels: DataFrame, default_start: date = DEFAULT_START) -> DataFrame:
    """Each panel's requested start date validated: the date used, or 'invalid'."""
    text = strip_space("start_date")
    empty = F.col("start_date").isNull() | (text == "")
    parsed = F.when(text.rlike(ISO_DATE_PATTERN), strict_date(text))
    return panels.select(
        "entity",
        F.when(empty, F.lit(default_start).cast("date")).otherwise(parsed).alias("effective_start"),
        F.when(empty, F.lit("default"))
        .when(parsed.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
        .alias("status"),
        F.col("start_date").alias("raw_start"),
    )


def panel_directory(panels: DataFrame) -> DataFrame:
    """Tidy names, parent validation and start-date status per panel."""
    ids = panels.select(F.col("entity").alias("parent_id"), F.lit(True).alias("parent_known"))
    with_parent = panels.join(ids, panels["parent_entity"] == ids["parent_id"], "left")
    status = (
        F.when(F.col("parent_entity").isNull(), F.lit("root"))
        .when(F.col("parent_entity") == F.col("entity"), F.lit("self"))
        .when(F.col("parent_known"), F.lit("ok"))
        .otherwise(F.lit("missing"))
    )
    params = panel_parameters(panels).select("entity", F.col("status").alias("start_status"))
    return with_parent.select(
        "entity",
        squeeze_space("name").alias("display_name"),
        "kind",
        "currency",
        "parent_entity",
        status.alias("parent_status"),
    ).join(params, "entity", "left")


def parent_steps(panels: DataFrame) -> DataFrame:
    """(entity, next): the parent when it names a panel, else NULL (a root)."""
    nodes = panels.select("entity", "parent_entity")
    ids = panels.select(F.col("entity").alias("pid"))
    return nodes.join(ids, nodes["parent_entity"] == ids["pid"], "left").select(
        "entity", F.col("pid").alias("next")
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_ancestry(panels: DataFrame) -> DataFrame:
    """Per panel: ``next``, ``root_entity``, ``depth`` and ``on_cycle``.

    ``root_entity`` and ``depth`` are NULL for panels whose chain revisits a
    panel; ``on_cycle`` is true for the members of such cycles.
    """
    steps = _checkpoint(parent_steps(panels))
    state = steps.select(
        "entity",
        F.coalesce("next", "entity").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.col("next").isNull().alias("done"),
    )
    state = _checkpoint(state)
    jump = 1
    while True:
        active = state.where(~F.col("done"))
        unresolved = active.count()
        if unresolved == 0:
            break
        # Once 2^k covers the unresolved count, one more round resolves every
        # chain that reaches a root; what is left then points into cycles.
        last_round = jump >= unresolved
        target = state.select(
            F.col("entity").alias("t_entity"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("done").alias("t_done"),
        )
        moved = active.join(target, active["ptr"] == target["t_entity"]).select(
            "entity",
            F.col("t_ptr").alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_done").alias("done"),
        )
        state = _checkpoint(state.where(F.col("done")).unionByName(moved))
        jump *= 2
        if last_round:
            break
    cycle_members = (
        state.where(~F.col("done"))
        .select(F.col("ptr").alias("member"))
        .distinct()
        .withColumn("on_cycle", F.lit(True))
    )
    resolved = state.select(
        "entity",
        F.when(F.col("done"), F.col("ptr")).alias("root_entity"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
    return (
        resolved.join(steps, "entity")
        .join(cycle_members, F.col("entity") == F.col("member"), "left")
        .select(
            "entity",
            "next",
            "root_entity",
            "depth",
            F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
        )
    )


def panel_ancestry(panels: DataFrame) -> DataFrame:
    """Top of each panel's ownership chain and the number of steps to it."""
    return resolve_ancestry(panels).select("entity", "root_entity", "depth")


def subtree_real_rate_rollup(ancestry: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per panel: size of its subtree, panels with a real rate, and their mean.

    Binary lifting: after round k every panel holds the totals of the panels
    below it at distance under 2^k, and a pointer to its 2^k-th ancestor. A
    round adds, for each panel, the totals of the panels whose pointer names
    it (one aggregate), then doubles the pointers (one join), so any depth
    takes O(log depth) rounds. Cycle members count only themselves: edges into
    and along cycles are cut first, which leaves a forest.
    """
    rate = kpis.select("entity", F.col("current_real_rate_10y").alias("rate"))
    nodes = ancestry.select("entity", "next", "on_cycle")
    targets = nodes.select(F.col("entity").alias("next"), F.col("on_cycle").alias("next_on_cycle"))
    cut = ~F.col("on_cycle") & ~F.coalesce(F.col("next_on_cycle"), F.lit(False))
    forest = nodes.join(targets, "next", "left").select(
        "entity", F.when(cut, F.col("next")).alias("up")
    )
    state = _checkpoint(
        forest.join(rate, "entity", "left").select(
            "entity",
            "up",
            F.lit(1).cast("long").alias("panels"),
            F.when(F.col("rate").isNotNull(), 1).otherwise(0).cast("long").alias("with_kpis"),
            F.coalesce(F.col("rate"), F.lit(0.0)).alias("rate_sum"),
        )
    )
    while state.where(F.col("up").isNotNull()).count() > 0:
        arriving = (
            state.where(F.col("up").isNotNull())
            .groupBy(F.col("up").alias("entity"))
            .agg(
                F.sum("panels").alias("add_panels"),
                F.sum("with_kpis").alias("add_with"),
                F.sum("rate_sum").alias("add_sum"),
            )
        )
        pointers = state.select(F.col("entity").alias("up"), F.col("up").alias("next_up"))
        state = _checkpoint(
            state.join(arriving, "entity", "left")
            .join(pointers, "up", "left")
            .select(
                "entity",
                F.col("next_up").alias("up"),
                (F.col("panels") + F.coalesce("add_panels", F.lit(0))).alias("panels"),
                (F.col("with_kpis") + F.coalesce("add_with", F.lit(0))).alias("with_kpis"),
                (F.col("rate_sum") + F.coalesce("add_sum", F.lit(0.0))).alias("rate_sum"),
            )
        )
    return state.select(
        "entity",
        F.col("panels").alias("subtree_panels"),
        "with_kpis",
        F.when(F.col("with_kpis") > 0, F.col("rate_sum") / F.col("with_kpis")).alias(
            "avg_real_rate"
        ),
    )


def root_kpi_rollup(ancestry: DataFrame, kpis: DataFrame) -> DataFrame:
    """Per top-level panel: spread of current real rates and inflation beneath it."""
    members = ancestry.where(F.col("root_entity").isNotNull()).select("entity", "root_entity")
    k = kpis.select(
        "entity",
        F.lit(True).alias("has_kpis"),
        F.col("current_real_rate_10y").alias("rate"),
        F.col("current_inflation_yoy").alias("inflation"),
    )
    return (
        members.join(k, "entity", "left")
        .groupBy("root_entity")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count("has_kpis").alias("with_kpis"),
            F.avg("rate").alias("avg_real_rate"),
            F.min("rate").alias("min_real_rate"),
            F.max("rate").alias("max_real_rate"),
            F.avg("inflation").alias("avg_inflation"),
        )
    )


def currency_kpi_rollup(panels: DataFrame, kpis: DataFrame) -> DataFrame:
    """Current real rates and inflation compared across panel currencies.

    One row per currency of the panels that have kpis (panels without a
    currency, or missing from the panel table, form the NULL group): how many,
    and the mean, least and greatest current real rate and mean inflation.
    """
    currency = panels.select("entity", "currency")
    return (
        kpis.join(currency, "entity", "left")
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("panels"),
            F.avg("current_real_rate_10y").alias("avg_real_rate"),
            F.min("current_real_rate_10y").alias("min_real_rate"),
            F.max("current_real_rate_10y").alias("max_real_rate"),
            F.avg("current_inflation_yoy").alias("avg_inflation"),
        )
    )
