"""Member behaviour models for RSVP acceptance and retention.

Both models train on labels from the window just before the cutoff date, with features computed
from data before that window. They then use the full history to predict outcomes after the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from rollcall.functions.times import add_days, day
from rollcall.learning.common import (
    fit_and_score,
    split_train_test_periods,
    save_probabilities,
)
from rollcall.operators.keys import min_value_by_key
from rollcall.operators.skew import HotKeys, bounded_tasks, salted_join
from rollcall.plans.answers import EVENT_MEMBER_KEY, filter_valid_invitations
from rollcall.plans.attendance import sum_columns
from rollcall.plans.members import filter_dated_answers
from rollcall.plans.staging import ACCEPTED, Staged
from rollcall.session import intermediate_scope, materialize
from rollcall.sources.store import Store

CUTOFF_DATE = date(2024, 11, 1)
HORIZON_DAYS = 61

_PRIOR_RESPONSE_COUNT = 4
_LOOKBACK_DAYS = (14, 30, 60, 120)


def build_acceptance_examples(
    rsvps: DataFrame, events: DataFrame, cut: date, days: int
) -> DataFrame:
    """Build labelled event-member pairs with response history by member, event and team."""
    responded_date = col("responded_date")
    is_accepted = col("rsvp_status_code") == ACCEPTED
    is_train_history = responded_date < day(add_days(cut, -days))
    is_test = responded_date >= day(cut)

    def aggregate_period(
        is_training: bool, is_history: Column, is_outcome: Column
    ) -> Column:
        return struct(
            lit(is_training).alias("is_training"),
            count_if(is_history).alias("answers"),
            count_if(is_history & is_accepted).alias("accepts"),
            bool_or(when(is_outcome, is_accepted)).alias("accepted"),
        )

    # Aggregate both periods in one row per pair to avoid duplicating rows before the groupBy.
    periods = array(
        aggregate_period(False, ~is_test, is_test),
        aggregate_period(True, is_train_history, ~is_train_history & ~is_test),
    )
    pairs_with_team = salted_join(
        filter_valid_invitations(rsvps)
        .groupBy(*EVENT_MEMBER_KEY)
        .agg(periods.alias("periods")),
        min_value_by_key(events, "event_id", "team_id"),
        "event_id",
        hot=HotKeys.of(rsvps, "event_id"),
    )
    pairs = pairs_with_team.select(*EVENT_MEMBER_KEY, "team_id", inline("periods"))
    pairs = materialize(pairs.where("answers > 0 OR accepted IS NOT NULL"))
    examples = pairs.where(col("accepted").isNotNull())
    join_keys = [["is_training", name] for name in (*EVENT_MEMBER_KEY, "team_id")]
    for key, hot_keys in zip(join_keys, HotKeys.of_each(examples, *join_keys)):
        history = (
            pairs.where(col("answers") > 0)
            .groupBy(*key)
            .agg(*sum_columns("answers", "accepts"), count("*").alias("pairs"))
            .toDF(
                *key, *(f"{key[1]}_{name}" for name in ("answers", "accepts", "pairs"))
            )
        )
        examples = salted_join(examples, history, key, hot=hot_keys)
    return examples.fillna(0)


def build_acceptance_features() -> list[Column]:
    """Build smoothed acceptance log-odds and a confidence weight for each aggregation level."""
    features = []
    for prefix in ("", "membership_id_", "event_id_", "team_id_"):
        answers = col(f"{prefix}answers")
        accepts = col(f"{prefix}accepts")
        odds = (accepts + _PRIOR_RESPONSE_COUNT / 2) / (
            answers - accepts + _PRIOR_RESPONSE_COUNT / 2
        )
        features += [log(odds), answers / (answers + _PRIOR_RESPONSE_COUNT)]
    # Repeated responses, e.g. to a recurring event, make at least one acceptance more likely.
    return [*features, log1p("event_id_answers") - log1p("event_id_pairs")]


def build_retention_examples(
    rsvps: DataFrame, memberships: DataFrame, cut: date, days: int
) -> DataFrame:
    """Build examples of members who responded before the cutoff, with member and team activity."""
    age = col("age")
    members = (
        split_train_test_periods(filter_dated_answers(rsvps), cut, days)
        .groupBy("is_training", "membership_id")
        .agg(
            count_if(age > 0).alias("answers"),
            F.min(when(age > 0, age)).alias("days_idle"),
            F.max(age).alias("days_known"),
            *(count_if(age.between(1, n)).alias(f"last_{n}") for n in _LOOKBACK_DAYS),
            bool_or(age.between(1 - days, 0)).alias("returned"),
        )
        .where(col("answers") > 0)
    )
    teams = min_value_by_key(memberships, "membership_id", "team_id")
    members = materialize(members.join(teams, "membership_id", "left"))
    key = ["is_training", "team_id"]
    team_history = members.groupBy(*key).agg(
        F.min("days_idle").alias("team_days_idle"),
        avg((col("last_60") > 0).cast("int")).alias("team_share_active"),
    )
    return salted_join(members, team_history, key)


def build_retention_features() -> list[Column]:
    member_columns = [
        "answers",
        "days_idle",
        "days_known",
        *(f"last_{n}" for n in _LOOKBACK_DAYS),
    ]
    return [
        *map(log1p, member_columns),
        log1p(coalesce("team_days_idle", "days_idle")),
        coalesce("team_share_active", lit(0.0)),
        isnull("team_id").cast("double"),
    ]


def predict_rsvp_acceptance(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut: date = CUTOFF_DATE,
    label_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the acceptance probability for each member invited on or after ``cut``.

    The result includes the actual outcome. Responses in the ``label_days`` before the cutoff
    provide the training labels, and all earlier responses provide the features. ``label_days``
    should roughly match the prediction horizon.
    """
    staged = Staged(spark, data_dir)
    store = Store(spark, target)
    table_name = "rsvp_acceptance"
    with intermediate_scope(spark), bounded_tasks(staged.rsvps):
        examples = materialize(
            build_acceptance_examples(staged.rsvps, staged.events, cut, label_days)
        )
        scored = fit_and_score(
            examples, build_acceptance_features(), "accepted", store, table_name
        )
        predictions = scored.select(
            *EVENT_MEMBER_KEY,
            "accepted",
            col("probability").alias("accept_probability"),
        )
        return save_probabilities(
            store, table_name, predictions, "accepted", "accept_probability"
        )


def predict_member_return(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut: date = CUTOFF_DATE,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the probability that each member active before ``cut`` returns within ``days``.

    The result includes the actual outcome.
    """
    staged = Staged(spark, data_dir)
    store = Store(spark, target)
    table_name = "member_return"
    with intermediate_scope(spark):
        examples = materialize(
            build_retention_examples(staged.rsvps, staged.memberships, cut, days)
        )
        scored = fit_and_score(
            examples, build_retention_features(), "returned", store, table_name
        )
        predictions = scored.select(
            "membership_id", "returned", col("probability").alias("return_probability")
        )
        return save_probabilities(
            store, table_name, predictions, "returned", "return_probability"
        )
