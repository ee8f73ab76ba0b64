"""Transitions between consecutive activities on a case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.predicates import is_time_registration, is_unclosed
from casewatch.functions.text import normalize_text
from casewatch.operators.fold import MeasureGroup, present
from casewatch.operators.joins import look_up
from casewatch.operators.timeline import Timeline, lead
from casewatch.plans.case_facts import aggregate_by_case
from casewatch.sources.schemas import CASE_KEY
from casewatch.sources.tables import CaseTables, Source


def task_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean elapsed days of each transition between consecutive activities.

    A case's steps are its distinct tasks with a start date and title, excluding time registration, ordered by start
    date, ID and title. A null `next_title` marks a last step, so its `unclosed_cases` count shows where cases stall.
    """
    tables = CaseTables(spark, source)
    tasks = tables.tasks.filter(~is_time_registration())
    steps = tasks.select(
        CASE_KEY, "startdato", "task_id", normalize_text("titel").alias("title")
    ).dropna()
    timeline = Timeline(steps, CASE_KEY, "startdato", ties=["task_id", "title"])
    case_transitions = (
        timeline.scan(steps.distinct(), next=lead(F.struct("title", "startdato")))
        .groupBy(CASE_KEY, "title", F.col("next.title").alias("next_title"))
        .agg(
            F.count("*").alias("steps"),
            F.sum(F.datediff("next.startdato", "startdato")).alias("days"),
        )
    )
    unclosed_cases = aggregate_by_case(
        MeasureGroup(tables.cases.filter(is_unclosed()), is_unclosed=present())
    )
    return (
        look_up(case_transitions, unclosed_cases, CASE_KEY, "left", sampled=steps)
        .groupBy("title", "next_title")
        .agg(
            F.sum("steps").alias("step_count"),
            F.count("*").alias("cases"),
            F.count("is_unclosed").alias("unclosed_cases"),
            (F.sum("days") / F.sum("steps")).alias("mean_days"),
        )
    )
