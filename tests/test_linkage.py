"""Tests for record linkage on synthetic patients: storage use and consistency across code paths."""

import random
from datetime import date, timedelta
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest

from tests.builders import make_episode, write_staging_tables
from tests.comparing import values
from wardledger.models.linkage import probable_patient_matches
from wardledger.models.match_weights import learn_match_weights
from wardledger.session import get_checkpoint_dir


def list_part_files(spark):
    return {
        path
        for path in Path(get_checkpoint_dir(spark)).rglob("part-*")
        if path.is_file()
    }


def test_checkpoint_size_is_bounded_for_two_id_blocks(spark, tmp_path):
    episodes = [
        make_episode(
            hesid, natno=hesid // 2, dob=date(1930, 1, 1) + timedelta(hesid // 2)
        )
        for hesid in range(4000)
    ]
    existing_files = list_part_files(spark)
    matches = probable_patient_matches(
        spark, write_staging_tables(tmp_path, staged_episodes=episodes)
    )
    checkpoint_bytes = sum(
        path.stat().st_size for path in list_part_files(spark) - existing_files
    )
    assert values(matches, "hesid", "matched_hesid") == [
        (n + 1, n) for n in range(0, 4000, 2)
    ]
    assert 0 < checkpoint_bytes < 200 * len(episodes)


def make_overlapping_episodes(hesids):
    """Generate matches and non-matches in overlapping natno and lopatid blocks of varying size."""
    rng = random.Random(7)
    person_by_natno = {}
    episodes = []
    for hesid in hesids:
        natno = rng.choice([0, rng.randrange(70)])
        lopatid = rng.choice([0, rng.randrange(70), rng.randrange(70)])
        dob = date(rng.randint(1950, 1959), rng.randint(1, 6), rng.randint(1, 6))
        person = {"dob": dob, "sex": rng.choice("12"), "ethnos": rng.choice("AaBCD")}
        if natno and rng.random() < 0.8:
            person = person_by_natno.setdefault(natno, person)
        if rng.random() < 0.2:
            person = person | {"dob": person["dob"].replace(day=rng.randint(7, 9))}
        natno_check = rng.choice("YYYN") if natno else "N"
        episodes.append(
            make_episode(
                hesid, natno=natno, natno_check=natno_check, lopatid=lopatid, **person
            )
        )
    return episodes


def get_agreement_levels(left, right):
    """Return, per comparison, a (0, None) baseline and the (level, index) of each matching key."""
    field_matches = {
        name: str(left[name]).upper() == str(right[name]).upper() for name in left
    }
    is_verified = (
        field_matches["natno"] and left["natno_check"] == right["natno_check"] == "Y"
    )
    dob_part_matches = [
        a == b for a, b in zip(left["dob"].split("-"), right["dob"].split("-"))
    ]
    comparisons = [
        [(1, field_matches["natno"]), (2, is_verified)],
        [(1, field_matches["lopatid"])],
        [
            *((1, a and b) for a, b in combinations(dob_part_matches, 2)),
            (2, field_matches["dob"]),
        ],
        [(1, field_matches["sex"])],
        [(1, field_matches["ethnos"])],
    ]
    return [
        [
            (0, None),
            *(
                (level, index)
                for index, (level, is_equal) in enumerate(keys)
                if is_equal
            ),
        ]
        for keys in comparisons
    ]


def compare_all_pairs(episodes):
    """Return natno/lopatid candidate pairs (lowest IDs first), match weights and probabilities."""
    identities = {tuple(row.values()): row for row in episodes}.values()
    pairs, counts = [], np.zeros((3, 2, 3, 2, 2))
    for low, high in combinations(sorted(identities, key=lambda row: row["hesid"]), 2):
        agreements = get_agreement_levels(low, high)
        pattern = tuple(keys[-1][0] for keys in agreements)
        if low["hesid"] < high["hesid"] and any(pattern[:2]):
            pairs.append((high["hesid"], low["hesid"], agreements, pattern))
            counts[pattern] += 1
    estimates = learn_match_weights(counts.reshape(6, 3, 2, 2), 10_000)
    return pairs, *(estimate.reshape(counts.shape) for estimate in estimates)


@pytest.mark.parametrize("threshold", [0.1, 0.5])
def test_linkage_matches_brute_force(either_spark, tmp_path, threshold):
    episodes = make_overlapping_episodes(range(300))
    pairs, weights, probabilities = compare_all_pairs(episodes)
    min_id_matches = {}
    for high_id, low_id, agreements, pattern in pairs:
        for block in product(*agreements):
            levels = tuple(level for level, _ in block)
            if any(levels[:2]) and probabilities[levels] >= threshold:
                min_id_matches.setdefault((high_id, block), (high_id, low_id, pattern))
    expected = [
        (high_id, low_id, pytest.approx(weights[pattern]))
        for high_id, low_id, pattern in sorted(set(min_id_matches.values()))
        if probabilities[pattern] >= threshold
    ]
    source = write_staging_tables(tmp_path, staged_episodes=episodes)
    matches = probable_patient_matches(either_spark, source, threshold)
    assert (
        expected
        and values(matches, "hesid", "matched_hesid", "match_weight") == expected
    )


def test_identities_with_same_hesid_are_not_paired(either_spark, tmp_path):
    episodes = make_overlapping_episodes(number // 3 for number in range(300))
    pairs, weights, _ = compare_all_pairs(episodes)
    candidates = {
        (high_id, low_id, weights[pattern]) for high_id, low_id, _, pattern in pairs
    }
    source = write_staging_tables(tmp_path, staged_episodes=episodes)
    matches = probable_patient_matches(either_spark, source, threshold=0)
    actual = values(matches, "hesid", "matched_hesid", "match_weight")
    assert set(actual) <= candidates
    assert {hesid for hesid, *_ in actual} == {hesid for hesid, *_ in candidates}
