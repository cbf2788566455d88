"""Tests for fuzzy name matching against a brute-force comparison of legacy and current customers."""

import re
import unicodedata
from collections import Counter
from os.path import commonprefix

import pytest

from tests.comparison import bag, create_duckdb_connection
from tillhouse.quality import queries


def normalize_name(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", name or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return re.sub(" +", " ", unaccented.lower()).strip(" ")


def within_one_edit(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_name_matching_finds_all_candidates(spark, as_if_large, request, tables):
    folder = request.getfixturevalue(tables)

    def load_names(source: str) -> dict[int, str]:
        rows = create_duckdb_connection(folder).sql(
            f"SELECT customer_id, customer_name FROM {source}"
        )
        return {
            key: normalize_name(name)
            for key, name in rows.fetchall()
            if normalize_name(name)
        }

    current_names = load_names("customers")
    expected = Counter()
    for legacy_id, name in load_names(
        "legacy_customers ANTI JOIN customers USING (customer_id)"
    ).items():
        matches = [
            (name != candidate, key)
            for key, candidate in current_names.items()
            if within_one_edit(name, candidate)
        ]
        if matches:
            edit_distance, best_match_id = min(matches)
            expected[legacy_id, best_match_id, int(edit_distance), len(matches)] += 1

    assert {edit_distance for _, _, edit_distance, _ in expected} == {0, 1}
    assert bag(queries.legacy_customer_matches(spark, folder)) == expected
