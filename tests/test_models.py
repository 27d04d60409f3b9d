"""Test the models against their defining equations, holdout data and simple baselines."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from roadlens.models import injury_risk
from roadlens.models.body_styles import body_style_imputation
from roadlens.models.damage_strength import make_damage_strength
from roadlens.models.fatality_odds import TERMS, fatality_odds_model
from roadlens.models.offences import charge_wording_groups, charges_with_offence
from roadlens.models.zip_profiles import zip_risk_clusters
from roadlens.sources.scratch import ScratchTable
from tests.tables import bag, fetch_rows, make_records, write_tables

EARLY = datetime(2023, 6, 30, 23, 59)
LATE = datetime(2023, 7, 1)


def assert_strengths_solve_their_equations(
    folder: str, actual: list, tolerance: float
) -> None:
    comparisons = fetch_rows(
        folder,
        """WITH rated AS (
            SELECT crash_id, nullif(veh_make_id, 'NA') AS make,
                if(veh_dmag_scl_1_id = 'NO DAMAGE', 0,
                    try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]+') AS INT)) AS level
            FROM unit QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
        )
        SELECT a.make, b.make FROM rated a JOIN rated b USING (crash_id)
        WHERE a.level < b.level AND a.make <> b.make""",
    )
    strengths = {row.veh_make_id: row.strength for row in actual}
    wins = Counter(winner for winner, _ in comparisons)
    opponent_strengths = defaultdict(list)
    for winner, loser in comparisons:
        opponent_strengths[winner].append(strengths[loser])
        opponent_strengths[loser].append(strengths[winner])
    assert bag(row[:3] for row in actual) == bag(
        (m, len(opponent_strengths[m]), wins[m]) for m in opponent_strengths
    )
    for make, strength in strengths.items():
        expected_wins = sum(
            strength / (strength + other) for other in [1, 1, *opponent_strengths[make]]
        )
        assert expected_wins == pytest.approx(wins[make] + 1, rel=tolerance)


def test_damage_strength(spark, tables):
    actual = make_damage_strength(spark, tables).collect()
    assert_strengths_solve_their_equations(tables, actual, tolerance=1e-10)


def write_contests(folder, comparisons: list) -> str:
    rows = [
        (str(crash_id), str(make), level)
        for crash_id, makes in enumerate(comparisons)
        for make, level in zip(makes, ["NO DAMAGE", "DAMAGED 2"])
    ]
    return write_tables(
        folder, unit=make_records("crash_id veh_make_id veh_dmag_scl_1_id", *rows)
    )


def test_damage_strength_with_imbalanced_comparisons(spark, tmp_path):
    comparisons = ["AB"] * 2000 + ["BC"] * 300 + ["CD"] * 5 + ["DC"] * 3 + ["XY"]
    folder = write_contests(tmp_path, comparisons)
    actual = make_damage_strength(spark, folder).collect()
    assert_strengths_solve_their_equations(folder, actual, tolerance=1e-10)


def test_damage_strength_with_over_a_thousand_makes(spark, tmp_path):
    folder = write_contests(
        tmp_path, np.random.default_rng(0).integers(1200, size=(12_000, 2))
    )
    actual = make_damage_strength(spark, folder).collect()
    assert len(actual) == 1200
    assert_strengths_solve_their_equations(folder, actual, tolerance=1e-10)


def test_damage_strength_raises_if_solver_does_not_converge(
    spark, tmp_path, monkeypatch
):
    solver = f"{make_damage_strength.__module__}.minimise_logistic_loss"
    monkeypatch.setattr(solver, lambda *_: np.zeros(2))
    with pytest.raises(ArithmeticError):
        make_damage_strength(spark, write_contests(tmp_path, ["AB"]))


@pytest.mark.parametrize("tables", ["sample", "awkward"], indirect=True)
def test_fatality_odds_minimise_the_penalised_loss(spark, tables):
    unit_subquery = (
        "FROM unit u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr"
    )
    persons = fetch_rows(
        tables,
        f"""SELECT prsn_injry_sev_id = 'KILLED', true, prsn_gndr_id = 'MALE',
            prsn_airbag_id = 'NOT DEPLOYED', prsn_rest_id = 'NONE', prsn_alc_rslt_id = 'Positive',
            crash_id IN (SELECT crash_id FROM charges WHERE charge LIKE '%SPEED%'),
            EXISTS ({unit_subquery} AND upper(veh_body_styl_id) LIKE '%MOTORCYCLE%'),
            EXISTS ({unit_subquery} AND regexp_extract(veh_dmag_scl_1_id, '[0-9]') > '4')
        FROM primary_person p WHERE prsn_injry_sev_id NOT IN ('NA', 'UNKNOWN')""",
    )
    data = np.array(persons, dtype=bool).astype(float)
    labels, features = data[:, 0], data[:, 1:]
    terms, counts, odds_ratios = zip(*fatality_odds_model(spark, tables).collect())
    assert (terms, counts) == (("intercept", *TERMS), tuple(features.sum(axis=0)))
    coefficients = np.log(odds_ratios)
    gradient = (
        features.T @ (1 / (1 + np.exp(-features @ coefficients)) - labels) / len(labels)
    )
    gradient[1:] += 2 * 0.00005 * coefficients[1:]
    assert np.abs(gradient).max() < 1e-12


@pytest.mark.parametrize("injuries", [[], ["KILLED"] * 3, ["NOT INJURED"] * 2])
def test_fatality_odds_are_null_without_both_classes(spark, tmp_path, injuries):
    folder = write_tables(
        tmp_path, primary_person=[{"prsn_injry_sev_id": i} for i in injuries]
    )
    expected = [
        ("intercept", len(injuries), None),
        *((term, 0, None) for term in TERMS),
    ]
    assert fatality_odds_model(spark, folder).collect() == expected


def area_under_curve(labels_and_scores: list) -> float:
    labelled = pd.DataFrame([pair for pair in labels_and_scores if pair[0] is not None])
    positives = labelled[0].sum()
    negatives = (~labelled[0]).sum()
    return (labelled[1].rank()[labelled[0]].mean() - (positives + 1) / 2) / negatives


def test_injury_risk_on_holdout_set(spark, tables, sample, tmp_path):
    holdout = fetch_rows(
        tables,
        """SELECT crash_id, unit_nbr, prsn_nbr,
            CASE WHEN prsn_injry_sev_id NOT IN ('NA', 'UNKNOWN')
                THEN prsn_injry_sev_id IN ('KILLED', 'SERIOUS INJURY') END AS severe,
            (
                SELECT coalesce(max(try_cast(regexp_extract(veh_dmag_scl_1_id, '[0-9]') AS INT)), 0)
                FROM unit u WHERE u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
            )
        FROM primary_person p WHERE (severe IS NOT NULL AND crash_ts < '2023-07-01') IS NOT TRUE""",
    )
    actual = injury_risk.injury_severity_prediction(
        spark, tables, str(tmp_path)
    ).collect()
    assert bag(row[:4] for row in actual) == bag(row[:4] for row in holdout)
    assert all(0 <= row.risk <= 1 for row in actual)
    if tables == sample:
        damage_only_auc = area_under_curve([row[3:] for row in holdout])
        assert area_under_curve([row[3:] for row in actual]) > damage_only_auc
        examples_df = injury_risk.injury_examples(spark, tables)
        rescored_df = injury_risk.score_injury_risk(
            PipelineModel.load(f"{tmp_path}/model"), examples_df
        )
        assert bag(actual) < bag(rescored_df)
    with pytest.raises(FileExistsError):
        injury_risk.injury_severity_prediction(spark, tables, str(tmp_path))


def test_injury_risk_has_no_leakage_from_holdout_labels_or_death_counts(
    spark, tmp_path
):
    columns = "prsn_nbr prsn_rest_id prsn_injry_sev_id death_cnt crash_ts"
    outcomes = [("NONE", "KILLED", "1"), ("BELT", "NOT INJURED", "0")] * 10
    training = [(f"early {n}", *outcome, EARLY) for n, outcome in enumerate(outcomes)]
    holdout = [
        ("1", "NONE", "NOT INJURED", "0", LATE),
        ("2", "BELT", "KILLED", "1", None),
    ] * 100
    folder = write_tables(
        tmp_path, primary_person=make_records(columns, *training, *holdout)
    )
    scored_df = injury_risk.injury_severity_prediction(spark, folder)
    risk = dict(scored_df.select("prsn_nbr", "risk").collect())
    assert risk["1"] > 0.9 and risk["2"] < 0.1


def test_model_scoring_is_independent_of_session_state(spark, awkward):
    session = spark.newSession()
    examples = ScratchTable(injury_risk.injury_examples(session, awkward))
    model = injury_risk.train_injury_model(examples.rows.dropna(subset="severe"))
    assert (
        len(injury_risk.score_injury_risk(model, examples.rows).collect())
        == examples.row_count
    )

    session.range(1).observe(Observation(), count("*")).collect()
    assert injury_risk.injury_severity_prediction(session, awkward).collect()


def test_injury_model_is_robust_to_duplicated_outlier(spark, tmp_path):
    typical = [
        ("NONE", "KILLED"),
        ("NONE", "NOT INJURED"),
        *[("BELT", "NOT INJURED")] * 2,
    ] * 10
    rows = [(str(crash_id), *person, EARLY) for crash_id, person in enumerate(typical)]
    rows += [("COPIED", "BELT", "KILLED", EARLY)] * 200
    rows += [(restraint, restraint, None, LATE) for restraint in ("NONE", "BELT")]
    persons = make_records("crash_id prsn_rest_id prsn_injry_sev_id crash_ts", *rows)
    folder = write_tables(tmp_path, primary_person=persons)
    scored_df = injury_risk.injury_severity_prediction(spark, folder)
    risk = dict(scored_df.select("crash_id", "risk").collect())
    assert risk["NONE"] > risk["BELT"]


def test_body_style_imputation_on_holdout_set(spark, tables, sample):
    training_filter = (
        "veh_body_styl_id NOT IN ('NA', 'UNKNOWN') AND crash_ts < '2023-07-01'"
    )
    select_sql = "SELECT crash_id, unit_nbr, veh_make_id, veh_body_styl_id FROM unit"
    counts_by_make = defaultdict(Counter)
    for _, _, make, style in fetch_rows(
        tables, f"{select_sql} WHERE {training_filter}"
    ):
        counts_by_make[make][style] += 1
    global_counts = sum(counts_by_make.values(), Counter())
    actual = body_style_imputation(spark, tables).collect()
    holdout = fetch_rows(tables, f"{select_sql} WHERE ({training_filter}) IS NOT TRUE")
    assert bag(row[:4] for row in actual) == bag(holdout)
    assert all(row.predicted_style in global_counts for row in actual)
    if tables == sample:
        labelled = [
            row[2:]
            for row in actual
            if row.veh_body_styl_id not in (None, "NA", "UNKNOWN")
        ]
        baseline_hits = [
            style == counts_by_make.get(make, global_counts).most_common()[0][0]
            for make, style, _ in labelled
        ]
        assert (
            np.mean([style == predicted for _, style, predicted in labelled])
            > np.mean(baseline_hits) + 0.2
        )


def test_body_style_imputation_falls_back_to_make_then_global_mode(spark, tmp_path):
    training = (
        [("A", "MODEL001X", "VAN")] * 3
        + [("A", None, "CAR")] * 5
        + [(None, None, "BUS")]
    )
    expected_styles = {
        ("A", "MODEL001Y"): "VAN",
        ("A", "MODEL002Y"): "CAR",
        (None, None): "BUS",
        ("UNSEEN", "SHORT"): "CAR",
    }
    rows = [("0", *vehicle, EARLY) for vehicle in training]
    rows += [
        (style, *vehicle, "NEVER LEARNT", LATE)
        for vehicle, style in expected_styles.items()
    ] * 9
    units = make_records("crash_id veh_make_id vin veh_body_styl_id crash_ts", *rows)
    actual = body_style_imputation(spark, write_tables(tmp_path, unit=units)).collect()
    assert len(actual) == 36 and all(
        row.predicted_style == row.crash_id for row in actual
    )


def test_zip_clusters_are_compact_and_converged(spark, tables):
    zip_rates = fetch_rows(
        tables,
        """SELECT drvr_zip, count(*) AS n, count(*) FILTER (prsn_alc_rslt_id = 'Positive') / n,
            count(*) FILTER (drvr_lic_type_id = 'UNLICENSED') / n,
            count(*) FILTER (prsn_rest_id = 'NONE') / n
        FROM primary_person WHERE drvr_zip IS NOT NULL GROUP BY 1 HAVING n >= 20""",
    )
    actual = zip_risk_clusters(spark, tables).collect()
    assert bag(row[:5] for row in actual) == bag(zip_rates)
    if zip_rates:
        points = np.array([row[2:5] for row in actual])
        labels = np.array([row[5] for row in actual])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        assigned_distances = np.linalg.norm(points - centroids[labels], axis=1)
        nearest_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(
            axis=1
        )
        assert (assigned_distances - nearest_distances).max() <= 0.01
        assert (assigned_distances**2).sum() <= 0.7 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_few_distinct_zip_points_get_separate_clusters(spark, tmp_path):
    rows = [
        ("1", "NONE"),
        ("2", "NONE"),
        ("3", "BELT"),
        ("4", None),
        ("5", "BELT"),
    ] * 20
    persons = make_records("drvr_zip prsn_rest_id", *rows, *[("TOO FEW", "NONE")] * 19)
    actual_df = zip_risk_clusters(spark, write_tables(tmp_path, primary_person=persons))
    assert [row.cluster_id for row in sorted(actual_df.collect())] == [1, 1, 0, 0, 0]


def test_charges_are_grouped_into_offences(spark, tmp_path):
    # Synthetic charges with deliberate typos. The first wording of each offence is the most frequent.
    offences = {
        "SPEEDING": [
            "SPEEDING",
            "spedeing 70 in a 45 zone",
            "§12-3 SPEDING",
            "EXCESS SPD.",
            "Too fast for rain, rule 4.1",
            "NO LICENSE SEEN AT FIRST, " * 300 + "- SPEEDING",
        ],
        "NO INSURANCE": [
            "NO INSURANCE",
            "NO INS. (COUNT 2)",
            "NOI NSURANCE - DROVE OFF AT SPEED",
        ],
        "SPEEDOMETER NOT WORKING": [
            "SPEEDOMETER NOT WORKING",
            "SPEED OMETER NOT WORKING",
        ],
        "SIGNAL OR SIGN IGNORED": [
            "NO RESPETÓ LA SEÑAL",
            "NO RESPETO LA SEAL",
            "RAN RED LIGHT",
        ],
        "": ["", "§ 12"],
    }
    texts = [
        text for wordings in offences.values() for text in wordings + wordings[:1] * 20
    ]
    folder = write_tables(
        tmp_path, charges=[{"charge": text} for text in [*texts, None]]
    )
    actual_df = charge_wording_groups(spark, folder).drop("usual_wording")
    assert bag(actual_df) == bag(
        (
            text,
            texts.count(text),
            offence,
            offence == "SPEEDING",
            "SPEED" in text,
            offence,
        )
        for offence, wordings in offences.items()
        for text in wordings
    )


def test_extracts_all_offences_and_ignores_remarks(spark, tmp_path):
    # Synthetic charges.
    expected = {
        "NO INSURANCE; SPEEDING": "NO INSURANCE; SPEEDING",
        "85 IN A 55": "SPEEDING",
        "RECKLESS DRIVING 90 MPH IN A 45 ZONE": "CARELESS DRIVING; SPEEDING",
        "HELD UP TRAFFIC 20 IN A 65": "HELD UP TRAFFIC",
        "TAILGATING": "FOLLOWING TOO CLOSELY",
        "DUI": "DRINK DRIVING",
        "DUI - TAILGATING - FLED AT HIGH SPEED": "DRINK DRIVING; FOLLOWING TOO CLOSELY",
        "UNINSURED; DRIVER STATED NOBODY WAS SPEEDING\nRULE 4": "NO INSURANCE",
        "SUSPENDED LOAD NOT SECURED": "SUSPENDED LOAD NOT SECURED",
        "SPEEDING, CLOCKED BY RADAR": "SPEEDING",
        "RADAR CLOCKING": "SPEEDING",
        "RADAR DETECTOR FITTED": "RADAR DETECTOR FITTED",
    }
    folder = write_tables(tmp_path, charges=[{"charge": text} for text in expected])
    actual_df = charges_with_offence(spark, folder).select(
        "charge", "all_offences", "speeding"
    )
    assert bag(actual_df) == bag(
        (text, offences, "SPEEDING" in offences) for text, offences in expected.items()
    )


def test_speeding_recall_and_precision_on_unseen_wordings(spark, sample, tmp_path):
    # Synthetic charges. Do not tune the cue patterns on these lists; some misclassifications are expected.
    speeding = """EXCEEDING MAXIMUM LAWFUL SPEED, DROVE ABOVE THE SIGNED LIMIT, 47 IN 30,
        82/60 MPH, FAIL TO REDUCE SPEED AT CURVE, SPEED GREATER THAN PRUDENT, 15 MPH OVER,
        TRAVELLING FASTER THAN CONDITIONS ALLOW, DRAG RACING ON HIGHWAY, EXCESO DE VELOCIDAD,
        UNSAFE SPD FOR FOG, SCHOOL ZONE LIMIT EXCEEDED, VIOLATION OF BASIC SPEED LAW, OVER POSTED,
        TOO HIGH FOR WEATHER, WENT 120 KPH IN AN 80, LEAD FOOT, CAUGHT BY SPEED CAMERA,
        UNREASONABLE PACE IN TOWN, DID NOT SLOW FOR ROADWORKS"""
    non_speeding = """DAMAGED A SPEED HUMP, STOLE A SPEED SIGN, SPEED LIMITER NOT FITTED,
        TOO SLOW FOR HIGH SPEED LANE, OVER POSTED LIMIT FOR WEIGHT, ALCOHOL ABOVE THE LIMIT,
        EXCESSIVE NOISE, EXCEEDED HOURS OF SERVICE, 30 IN A 70 ZONE, 9 RIDERS IN A 5 SEAT CAR,
        BROKEN SPEEDOMETER, SEAT BELT NOT FASTENED, LOAD TOO HIGH FOR BRIDGE, STOPPED IN FAST LANE,
        UNSAFE U TURN, NO LAMP ON TEN SPEED BICYCLE, OBSCURED A SPEED LIMIT SIGN, LOST CONTROL,
        ENTERED CLOSED WORK ZONE, TAG EXPIRED 11/10"""
    speeding, non_speeding = (
        {text.strip() for text in texts.split(",")}
        for texts in (speeding, non_speeding)
    )
    texts = [
        *speeding,
        *non_speeding,
        *(text for (text,) in fetch_rows(sample, "SELECT charge FROM charges")),
    ]
    folder = write_tables(tmp_path, charges=[{"charge": text} for text in texts])
    flagged = {
        row.charge
        for row in charge_wording_groups(spark, folder).collect()
        if row.speeding
    }
    assert len(flagged & speeding) >= 0.75 * len(speeding)
    assert len(flagged & speeding) >= 0.85 * len(flagged & (speeding | non_speeding))


def test_charges_are_classified_with_custom_patterns(spark, tmp_path):
    # Synthetic charges, one with a deliberate typo.
    rows = [("1", "LAMP OUT", "DEFECT")] * 3 + [
        (None, "LMAP OUT", "DEFECT"),
        ("2", None, None),
    ]
    rows += [("3", "Bald tires.", "DEFECT"), ("3", "TOO FAST", "TOO FAST")]
    folder = write_tables(
        tmp_path, charges=make_records("crash_id charge", *(row[:2] for row in rows))
    )
    actual_df = charges_with_offence(spark, folder, cues={"DEFECT": ["LAMP", "TIRES?"]})
    assert bag(actual_df.select("crash_id", "charge", "offence")) == bag(rows)


def test_every_charge_text_maps_to_one_offence(spark, tables, sample):
    actual = charge_wording_groups(spark, tables).collect()
    charge_counts = fetch_rows(
        tables, "SELECT charge, count(*) FROM charges WHERE charge NOTNULL GROUP BY 1"
    )
    assert bag(row[:2] for row in actual) == bag(charge_counts)
    if tables == sample:
        assert len({row.offence for row in actual}) < len(charge_counts) / 20
        assert any(row.speeding and not row.found_by_keyword for row in actual)
