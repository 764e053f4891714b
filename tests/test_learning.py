"""Tests for the ML jobs: accuracy on holdout data and absence of data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from rollcall.catalog import JOBS
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store
from tests import made_up
from tests.support import to_multiset, query_duckdb, run_checks_in_background

MESSY_TABLES = made_up.generate_messy_tables(seed=1)

# Output columns that must not depend on holdout data, by job.
PREDICTION_COLUMNS = {
    "predict_rsvp_acceptance": ["event_id", "membership_id", "accept_probability"],
    "predict_member_return": ["membership_id", "return_probability"],
    "forecast_event_turnout": ["event_id", "predicted_turnout"],
}


def area_under_roc(labels, scores):
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return ((positives > negatives) + 0.5 * (positives == negatives)).mean()


def haversine_km(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat_b - lat_a) / 2) ** 2 + lon_term))


@pytest.fixture
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def target(spark, tmp_path):
    return Store(spark, str(tmp_path / "target"))


def test_predicts_rsvp_acceptance_for_holdout_pairs(spark, sample, target):
    result = JOBS["predict_rsvp_acceptance"](spark, sample, target.folder)
    assert to_multiset(result.drop("accept_probability")) == to_multiset(
        query_duckdb(
            sample,
            """SELECT event_id, membership_id, bool_or(rsvp_status = 1) FROM invitations
            WHERE responded_date >= DATE '2024-11-01' GROUP BY 1, 2""",
        )
    )
    pdf = result.toPandas()
    auc = area_under_roc(pdf.accepted.values, pdf.accept_probability.values)
    assert auc > 0.7
    reported_metrics = target.table("rsvp_acceptance").notes["quality"]
    assert reported_metrics == pytest.approx({"area_under_roc": auc})


def test_predicts_return_for_members_active_before_cutoff(spark, sample):
    result = JOBS["predict_member_return"](spark, sample)
    assert to_multiset(result.drop("return_probability")) == to_multiset(
        query_duckdb(
            sample,
            """SELECT membership_id,
                count(*) FILTER (responded_date BETWEEN DATE '2024-11-01' AND DATE '2024-12-31') > 0
            FROM staged_rsvps WHERE rsvp_status IN (1, 2) AND membership_id IS NOT NULL
            GROUP BY 1 HAVING min(responded_date) < DATE '2024-11-01'""",
        )
    )
    pdf = result.toPandas()
    assert area_under_roc(pdf.returned.values, pdf.return_probability.values) > 0.75


def test_turnout_forecast_beats_median_baseline(spark, sample, target):
    turnouts = query_duckdb(
        sample,
        """SELECT event_id, CAST(min(event_start_time) AS DATE) AS start,
            count(DISTINCT membership_id) FILTER (rsvp_status = 1)
        FROM staged_events LEFT JOIN event_rsvps USING (event_id)
        WHERE event_id IS NOT NULL GROUP BY 1 HAVING year(start) < 2025""",
    )
    result = JOBS["forecast_event_turnout"](spark, sample, target.folder)
    holdout_turnouts = [
        (event, n) for event, start, n in turnouts if start >= date(2024, 11, 1)
    ]
    assert to_multiset(result.drop("predicted_turnout")) == to_multiset(
        holdout_turnouts
    )

    pdf = result.toPandas()
    median = np.median([n for _, start, n in turnouts if start < date(2024, 11, 1)])
    mae = (pdf.predicted_turnout - pdf.actual_turnout).abs().mean()
    baseline_mae = (median - pdf.actual_turnout).abs().mean()
    assert mae < 0.8 * baseline_mae
    reported_metrics = target.table("event_turnout").notes["quality"]
    assert reported_metrics == pytest.approx(
        {"mean_absolute_error": mae, "baseline_error": baseline_mae}
    )


def test_active_teams_forecast_error_is_below_20_percent(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    pdf = JOBS["forecast_daily_active_teams"](spark, data_dir).toPandas()
    assert dict(zip(pdf.forecast_date, pdf.actual_teams)) == dict(
        query_duckdb(
            data_dir,
            """SELECT CAST(event_start_time AS DATE) AS day, count(DISTINCT team_id)
            FROM staged_events
            WHERE day BETWEEN DATE '2024-12-01' AND DATE '2024-12-28' GROUP BY 1""",
        )
    )
    assert (
        pdf.predicted_teams - pdf.actual_teams
    ).abs().sum() < 0.2 * pdf.actual_teams.sum()


def test_forecasts_weekly_seasonality_from_training_dates_only(spark, tmp_path):
    saturdays = [datetime(2024, 10, 5, 10) + timedelta(weeks=n) for n in range(9)]
    starts = [(team, str(day)) for day in saturdays for team in ("a", "b", "b", None)]
    starts += [("c", "soon"), *((f"t{n}", "2024-12-02 00:00:00") for n in range(9))]
    events = [(None, team, start, *[None] * 4) for team, start in starts]
    data_dir = made_up.write_tables(tmp_path, {"team_events": events})
    days = [date(2024, 12, n) for n in range(1, 29)]
    assert to_multiset(
        JOBS["forecast_daily_active_teams"](spark, data_dir)
    ) == to_multiset(
        (day, 9 * (day.day == 2), 2.0 * (day.weekday() == 5)) for day in days
    )


def test_most_holdout_coordinates_are_imputed_within_25_km(spark, sample, target):
    pdf = JOBS["impute_event_coordinates"](spark, sample, target.folder).toPandas()
    coords_by_event = dict(
        query_duckdb(sample, "SELECT event_id, [latitude, longitude] FROM one_event")
    )
    holdout_pdf = pdf[pdf.held_out]
    true_coords = np.array([coords_by_event[event] for event in holdout_pdf.event_id]).T
    accuracy = (
        haversine_km(*true_coords, holdout_pdf.est_latitude, holdout_pdf.est_longitude)
        <= 25
    ).mean()
    assert accuracy > 0.8
    assert not pdf.isna().any().any()
    assert target.table("event_positions").notes["quality"][
        "share_near"
    ] == pytest.approx(accuracy)


def test_coordinate_imputation_falls_back_from_team_to_country_to_global(
    spark, tmp_path
):
    def make_event(event_id, team, month, *coords):
        return (
            event_id,
            team,
            f"2024-{month}-01 10:00:00",
            None,
            *(coords or (None, None)),
            None,
        )

    tables = {
        "teams": [
            ("oslo", "", "NO", None),
            ("new", "", "NO", None),
            ("lagos", "", "NG", None),
        ],
        "team_events": [
            *(make_event(f"o{n}", "oslo", "05", 59.9, 10.7) for n in range(2)),
            *(make_event(f"l{n}", "lagos", "05", 6.5, 3.4) for n in range(4)),
            make_event("away", "oslo", "05", 40.0, -3.0),
            make_event("held out", "new", "12", -30.0, 20.0),
            make_event("placeholder", "oslo", "05", 0.0, 0.0),
            make_event("teamless", None, "05"),
        ],
    }
    result = JOBS["impute_event_coordinates"](
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert to_multiset(result) == to_multiset(
        [
            ("held out", True, 59.9, 10.7),
            ("placeholder", False, 59.9, 10.7),
            ("teamless", False, 6.5, 3.4),
        ]
    )


def test_clusters_span_antimeridian_and_exclude_invalid_coordinates(spark, tmp_path):
    valid_coords = {"east": (0.0, 179.9), "west": (0.0, -179.9), "pole": (90.0, 5.0)}
    invalid_coords = {
        "zero": (0.0, 0.0),
        "half": (1.0, None),
        "far": (91.0, 0.0),
        "nan": (np.nan, 1.0),
    }
    locations = [*valid_coords.items(), *invalid_coords.items(), (None, (5.0, 5.0))] * 2
    events = [
        (event_id, None, None, None, *coords, None) for event_id, coords in locations
    ]
    data_dir = made_up.write_tables(tmp_path, {"team_events": events})
    result = JOBS["cluster_event_areas"](spark, data_dir, count=2).collect()
    assert {row.event_id: row.area_id for row in result} == {
        "east": 0,
        "west": 0,
        "pole": 1,
    }
    km_to_centroid = {
        row.event_id: haversine_km(*row[1:3], *row[4:6]) for row in result
    }
    assert km_to_centroid == pytest.approx(
        {"east": 11.12, "west": 11.12, "pole": 0}, abs=0.01
    )


def test_assigns_each_event_to_nearest_stored_centroid(spark, sample, target):
    result = JOBS["cluster_event_areas"](spark, sample, target.folder)
    pdf = result.toPandas()
    centroids = target.read("event_areas").toPandas().sort_values("area_id")
    assert list(centroids.area_id) == list(range(20))
    distance_matrix = np.array(
        [
            haversine_km(pdf.latitude, pdf.longitude, *centroid)
            for _, *centroid in centroids.values
        ]
    )
    assigned_distances = haversine_km(
        pdf.latitude, pdf.longitude, pdf.centre_latitude, pdf.centre_longitude
    )
    assert (assigned_distances <= distance_matrix.min(axis=0) + 0.001).all()
    assert assigned_distances.mean() < 300
    assert to_multiset(JOBS["cluster_event_areas"](spark, sample)) == to_multiset(
        result
    )


@pytest.fixture(scope="module")
def with_other_outcomes(spark, messy_data, tmp_path_factory, request):
    """Check that altering the status and time of holdout RSVPs does not change predictions."""

    def alter_rsvp(row):
        should_alter = (row[4] or "").startswith(("2024-11-2", "2024-12")) and row[
            3
        ] in (0, 1, 2)
        return (
            (*row[:3], (row[3] + 1) % 3, "2024-11-01 00:00:00", row[5])
            if should_alter
            else row
        )

    tables = {
        **MESSY_TABLES,
        "event_rsvps": [
            alter_rsvp(row) for row in reversed(MESSY_TABLES["event_rsvps"])
        ],
    }
    altered_data = made_up.write_tables(tmp_path_factory.mktemp("altered"), tables)

    def assert_no_leakage(job):
        original_df, altered_df = (
            JOBS[job](spark, data_dir) for data_dir in (messy_data, altered_data)
        )
        assert to_multiset(original_df) != to_multiset(altered_df)
        assert to_multiset(original_df.select(PREDICTION_COLUMNS[job])) == to_multiset(
            altered_df.select(PREDICTION_COLUMNS[job])
        )
        assert original_df.dropna().count() == original_df.count()

    yield from run_checks_in_background(spark, assert_no_leakage, request)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_holdout_rsvps_do_not_leak_into_predictions(with_other_outcomes, job):
    with_other_outcomes[job].result()


@pytest.fixture(scope="module")
def on_planted_habits(spark, tmp_path_factory, request):
    """Evaluate each model on synthetic data with a known signal.

    Engaged members mostly accept a large team's events all year. The rest tend to decline and churn.
    """
    rng = random.Random(0)
    events = []
    rsvps = list(MESSY_TABLES["event_rsvps"][:40])
    for week in range(52):
        start = datetime(2024, 1, 6) + timedelta(weeks=week)
        events += [
            (f"{team}{week}", team, str(start), *[None] * 4) for team in ("big", "tiny")
        ]
        for n in range(60):
            is_engaged = n < 30
            if is_engaged or week < n - 20 or n % 10 == 0:
                status = 1 if rng.random() < (0.85 if is_engaged else 0.15) else 2
                event = f"{'big' if is_engaged else 'tiny'}{week}"
                rsvps.append(
                    (None, event, f"p{n}", status, str(start - timedelta(1)), start)
                )
    tables = {"team_events": events, "event_rsvps": rsvps}
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("habits"), tables)

    def assert_model_quality(job):
        pdf = JOBS[job](spark, data_dir).toPandas()
        actual = pdf.iloc[:, -2].values
        predicted = pdf.iloc[:, -1].values
        if job == "forecast_event_turnout":
            assert np.abs(predicted - actual).mean() < 0.25 * actual.mean()
        else:
            assert area_under_roc(actual, predicted) > 0.65

    yield from run_checks_in_background(spark, assert_model_quality, request)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_models_learn_synthetic_signal(on_planted_habits, job):
    on_planted_habits[job].result()


def test_segments_teams_by_engagement_level(spark, tmp_path):
    tables = {
        name: [] for name in ("teams", "memberships", "team_events", "event_rsvps")
    }
    profiles = {"busy": (20, 9, 1), "quiet": (3, 1, 2)}
    for profile, (num_members, num_events, status) in profiles.items():
        for team in (f"{profile}{n}" for n in range(4)):
            tables["teams"].append((team, None, None, None))
            tables["memberships"] += [
                (f"{team}m{m}", team, None, None) for m in range(num_members)
            ]
            tables["team_events"] += [
                (f"{team}e{e}", team, *[None] * 5) for e in range(num_events)
            ]
            tables["event_rsvps"] += [
                (None, f"{team}e0", f"{team}m{m}", status, None, datetime(2024, 1, 1))
                for m in range(num_members)
            ]
    tables["teams"] += [(None, None, None, None), tables["teams"][0]]
    data_dir = made_up.write_tables(tmp_path, tables)
    result = JOBS["segment_teams_by_engagement"](spark, data_dir, count=2).collect()
    assert len(result) == 8
    assert {(row.team_id[:-1], row.segment_name) for row in result} == {
        ("busy", "large, often meeting, keen"),
        ("quiet", "small, rarely meeting, reluctant"),
    }


def test_memberships_with_shared_rsvp_sessions_resolve_to_one_person(spark, tmp_path):
    rng, teams = random.Random(0), ["a", "b", "c"]
    people = [[f"a{n}", f"b{n}"] for n in range(10)] + [["a50", "b50", "c50"]]
    people += [[f"{team}{n}"] for team in teams for n in range(10, 30)]
    rsvps = []
    for memberships in people:
        for day in rng.sample(range(60), 10):
            session_start = datetime(2024, 5, 1) + timedelta(
                days=day, seconds=rng.randrange(80_000)
            )
            rsvps += [
                (
                    None,
                    m[0],
                    m,
                    1,
                    str(session_start + timedelta(seconds=20 * n)),
                    session_start,
                )
                for n, m in enumerate(memberships)
                if rng.random() < 0.9
            ]
    tables = {
        "memberships": [(m, m[0], None, None) for person in people for m in person] * 2,
        "team_events": [(team, team, None, None, 59.9, 10.7, None) for team in teams],
        "event_rsvps": [*rsvps, (None, "a", None, 1, None, datetime(2024, 1, 1))],
    }
    result = JOBS["resolve_member_identity"](
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert to_multiset(result) == to_multiset(
        (m, min(p), min(p)) for p in people for m in p
    )


def test_identity_resolution_has_high_precision_and_recall_on_busy_network(
    spark, tmp_path
):
    rng = random.Random(1)
    start = datetime(2024, 12, 1)

    def sample_session_starts(count):
        days = rng.sample(range(10), count)
        return [
            start + timedelta(days=day, seconds=rng.randrange(7_200)) for day in days
        ]

    true_pairs = [[f"a{n}", f"b{n}"] for n in range(40)]
    singletons = [[f"{'abc'[n % 3]}{n}"] for n in range(100, 3_000)]
    teammates = [[f"c{n}", f"c{n + 10}"] for n in range(5)]
    # All members share one gateway for the same two hours a day: about one action per five seconds.
    actions = [
        (member, "gateway", session_start + timedelta(seconds=40 * n))
        for group in true_pairs + singletons + teammates
        for session_start in sample_session_starts(5)
        for n, member in enumerate(group)
    ]
    actions += [("a1", None, start), (None, "home", start), actions[0]]
    members = [
        (m, m[0], None, None)
        for group in true_pairs + singletons + teammates
        for m in group
    ]
    data_dir = made_up.write_tables(tmp_path, {"memberships": members})
    schema = "membership_id string, network_id string, acted_at timestamp_ntz"
    create_small_dataframe(spark, actions, schema).write.parquet(
        f"{data_dir}/member_actions.parquet"
    )

    resolved = JOBS["resolve_member_identity"](spark, data_dir).collect()
    predicted_pairs = {
        (row.person_id, row.membership_id) for row in resolved if row[0] != row[1]
    }
    true_positives = predicted_pairs & set(map(tuple, true_pairs))
    assert len(true_positives) >= 0.95 * len(true_pairs)
    assert len(true_positives) >= 0.9 * len(predicted_pairs)


def test_identity_resolution_handles_large_groups_and_interleaved_sessions(
    spark, tmp_path
):
    start = datetime(2024, 12, 1, 8)
    group = [f"g{n:02}" for n in range(40)]
    actions = [
        (m, "club", start + timedelta(days=day)) for m in group for day in range(5)
    ]
    # Add enough background traffic that the 40 members' co-occurrence cannot be due to chance.
    actions += [(f"v{n}", "club", start - timedelta(hours=n + 1)) for n in range(600)]
    for day in range(5):
        morning = start + timedelta(days=day)
        actions += [("a", "home", morning), ("b", "home", morning)]
        actions += [("a", "work", morning + timedelta(hours=n)) for n in range(1, 6)]
    members = [(m, m, None, None) for m in (*group, "a", "b")]
    data_dir = made_up.write_tables(tmp_path, {"memberships": members})
    schema = "membership_id string, network_id string, acted_at timestamp_ntz"
    create_small_dataframe(spark, actions, schema).write.parquet(
        f"{data_dir}/member_actions.parquet"
    )
    expected = [("a", "a", "a"), ("b", "a", "a"), *((m, "g00", "g00") for m in group)]
    expected += [(f"v{n}",) * 3 for n in range(600)]
    assert to_multiset(JOBS["resolve_member_identity"](spark, data_dir)) == to_multiset(
        expected
    )


def test_two_weeks_of_constant_history_give_constant_forecast(spark, tmp_path):
    days = [datetime(2024, 11, 17, 10) + timedelta(days=n) for n in range(14)]
    events = [(None, f"t{n}", str(day), *[None] * 4) for day in days for n in range(40)]
    data_dir = made_up.write_tables(tmp_path, {"team_events": events})
    forecast = JOBS["forecast_daily_active_teams"](spark, data_dir).collect()
    assert [row.predicted_teams for row in forecast] == [40.0] * 28


def test_segments_separate_bursty_and_weekly_teams_with_equal_counts(
    spark, tmp_path, target
):
    last_start = datetime(2024, 12, 28, 18)
    intervals = {"weekly": timedelta(weeks=1), "bursty": timedelta(minutes=10)}
    teams = {
        f"{cadence}{n}": interval
        for cadence, interval in intervals.items()
        for n in range(4)
    }
    tables = {
        "teams": [(team, None, None, None) for team in teams],
        "team_events": [
            (f"{team}e{n}", team, str(last_start - n * interval), *[None] * 4)
            for team, interval in teams.items()
            for n in range(10)
        ],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    result = JOBS["segment_teams_by_engagement"](
        spark, data_dir, target.folder, count=2
    ).collect()
    assert {(row.team_id[:-1], row.segment_name) for row in result} == {
        ("weekly", "well spaced"),
        ("bursty", "in bursts"),
    }
    assert target.table("team_segments").notes["quality"][
        "mean_silhouette"
    ] == pytest.approx(1)
