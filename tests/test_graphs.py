"""Tests for connected components, hierarchies, households and student record linkage."""

import itertools
import random
from collections import Counter

import pytest

from rollbook.operators import graphs, identity
from rollbook.queries import families, students
from tests.support.inputs import multiset, day, create_df, rows

IDENTITIES_SCHEMA = (
    "tenant_code string, api_year int, student_id string, first_name string, last_name string, "
    "birth_date date, state_student_id string"
)


@pytest.mark.parametrize(
    "edges_per_task", [5, 1000], ids=["several passes", "one pass"]
)
def test_connected_components_match_naive_set_merge(spark, edges_per_task):
    rng = random.Random(11)
    edges = [
        *itertools.pairwise(f"chain {n}" for n in rng.sample(range(120), 120)),
        *(("hub", f"spoke {n}") for n in range(100)),
        *(tuple(map(str, rng.sample(range(200), 2))) for _ in range(120)),
    ]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = {}
    edges_df = create_df(spark, "a string, b string", edges * 2)
    for row in graphs.connected_components(edges_df, edges_per_task).collect():
        actual.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_resolve_hierarchy_matches_naive_ancestor_traversal(spark):
    rng = random.Random(2)
    parents = {
        "0": None,
        "self": "self",
        "ping": "pong",
        "pong": "ping",
        "orphan": "missing",
    }
    parents |= {str(n): str(n - 1) for n in range(1, 33)}
    for n in range(100):
        parents[f"leaf {n}"] = rng.choice(list(parents))
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        paths[node] = path
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )

    def build_expected_row(node, path):
        if len(path) > len(parents):
            return node, "cycle", None, None, None
        status = "broken" if parents[path[-1]] else "rooted"
        return node, status, path[-1], len(path) - 1, descendant_counts[node]

    nodes = [("north", 2024, *edge) for edge in parents.items()]
    nodes.append(("south", 2024, "missing", None))
    nodes_df = create_df(
        spark, "tenant_code string, api_year int, node string, parent string", nodes
    )
    resolved_df = graphs.resolve_hierarchy(nodes_df, "node", "parent").where(
        "tenant_code = 'north'"
    )
    assert rows(resolved_df, "node status top_id depth descendants") == multiset(
        *itertools.starmap(build_expected_row, paths.items())
    )


def test_households_link_students_only_through_coresident_adults(inputs):
    links = [("1", "x", True), ("2", "x", True), ("2", "4", True), ("3", "4", True)]
    for student, adult, lives_with in [*links, ("4", "x", False), ("4", "y", None)]:
        inputs.add(
            "studentContactAssociations",
            student=student,
            contactUniqueId=adult,
            livesWith=lives_with,
        )
    columns = "student_id household_id household_students household_adults"
    assert rows(inputs.run(families.households), columns) == multiset(
        ("1", "1", 3, 2), ("2", "1", 3, 2), ("3", "1", 3, 2), ("4", "4", 1, 0)
    )


def test_students_link_transitively_on_ids_and_names_but_not_blanks(spark):
    identities = [
        ("a", 2024, "1", "Ida", "Elm", day(1), None),
        ("a", 2025, "1", None, None, None, "S1"),
        ("b", 2025, "2", "Other", "Name", day(2), "S1"),
        ("c", 2024, "3", " IDA", "elm ", day(1), ""),
        ("c", 2024, "4", " ", "Elm", day(1), ""),
        ("d", 2024, "1", " ", "Elm", day(1), None),
    ]
    linked_df = identity.link_students(create_df(spark, IDENTITIES_SCHEMA, identities))
    assert rows(
        linked_df, "person_tenant_code person_student_id person_rows person_tenants"
    ) == multiset(*[("a", "1", 4, 3)] * 4, ("c", "4", 1, 1), ("d", "1", 1, 1))


def test_fuzzy_matching_finds_injected_near_duplicates_without_false_positives(spark):
    rng = random.Random(13)

    def random_name():
        return "".join(rng.choices("bcdefghiklmnoprstu", k=6)).title() + "e"

    mutations = [
        lambda first, last, dob, state_id: (
            first[:2] + "z" + first[3:],
            last,
            dob,
            None,
        ),
        lambda first, last, dob, state_id: (first, last[:-1], dob, None),
        lambda first, last, dob, state_id: (
            first[1] + first[0] + first[2:],
            last,
            dob,
            state_id,
        ),
        lambda first, last, dob, state_id: (
            first,
            f"{last}-{random_name()}",
            dob,
            None,
        ),
        lambda first, last, dob, state_id: (
            first.replace("e", "é"),
            f" {last.upper()}",
            dob,
            None,
        ),
        lambda first, last, dob, state_id: (
            first,
            last,
            dob.replace(year=2013),
            state_id,
        ),
        lambda first, last, dob, state_id: (first, last, dob, state_id[:-1]),
        lambda first, last, dob, state_id: (first, random_name(), dob, state_id),
    ]
    identities = [("a", 2024, "blank", None, "", None, "")]
    expected_pairs = []
    for n in range(400):
        student = (
            random_name(),
            random_name(),
            day(rng.randrange(60)),
            str(rng.randrange(10**9)),
        )
        identities.append(("a", 2024, str(n), *student))
        if n < 80:
            identities.append(
                ("b", 2025, f"moved {n}", *mutations[n % len(mutations)](*student))
            )
            expected_pairs.append((str(n), f"moved {n}"))
        elif n < 100:
            identities.append(
                (
                    "b",
                    2025,
                    f"twin {n}",
                    random_name(),
                    *student[1:3],
                    student[3][:-1] + "x",
                )
            )
        elif n < 120:
            identities.append(("a", 2025, f"same district {n}", *student))
    matches_df = identity.find_fuzzy_matches(
        create_df(spark, IDENTITIES_SCHEMA, identities), min_score=0.7
    )
    assert rows(matches_df, "student_id match_student_id") == multiset(*expected_pairs)


def test_fuzzy_matching_scores_every_identity_with_a_common_name(spark, monkeypatch):
    monkeypatch.setattr(identity, "_IDENTITIES_PER_SLICE", 1)
    state_ids = {"a": "111111", "b": "505050", "c": "505051", "d": "999999"}
    identities = [
        (t, 2024, "1", "Ida", "Elm", day(1), state_id)
        for t, state_id in state_ids.items()
    ]
    identities.append(("e", 2024, "1", "Rare", "Name", day(2), "707070"))
    identities.append(("f", 2024, "1", "Rare", "Name", None, "707071"))
    matches_df = identity.find_fuzzy_matches(
        create_df(spark, IDENTITIES_SCHEMA, identities), min_score=0.7
    )
    expected = dict.fromkeys(itertools.combinations("abcd", 2), 0.75)
    expected |= {("b", "c"): 0.875, ("e", "f"): 0.75}
    assert rows(matches_df, "tenant_code match_tenant_code score") == multiset(
        *((*pair, score) for pair, score in expected.items())
    )


def test_placeholder_name_yields_one_row_per_student_not_per_pair(spark):
    identities = [
        (f"t{n % 3}", 2024, str(n), "No", "Name", day(1), None) for n in range(300)
    ]
    matches = identity.find_fuzzy_matches(
        create_df(spark, IDENTITIES_SCHEMA, identities), min_score=0.7
    ).collect()
    assert len(matches) < 300 and {row.alike_students for row in matches} == {300}
    assert (
        len({s for row in matches for s in (row.student_id, row.match_student_id)})
        == 300
    )


def test_fuzzy_matching_recovers_sample_students_sharing_a_state_id(spark, sample_dir):
    students_df = students.student_dimension(spark, sample_dir)
    keys_by_state_id = {}
    for row in students_df.dropna(
        subset=["first_name", "last_name", "birth_date"]
    ).collect():
        keys_by_state_id.setdefault(row.state_student_id, set()).add(
            (row.tenant_code, row.student_id)
        )
    expected_pairs = {
        (*a, *b)
        for state_id, student_keys in keys_by_state_id.items()
        for a, b in itertools.combinations(sorted(student_keys), 2)
        if state_id and a[0] != b[0]
    }
    masked_df = students_df.drop("state_student_id").selectExpr(
        "*", "STRING(NULL) AS state_student_id"
    )
    columns = "tenant_code student_id match_tenant_code match_student_id"
    assert expected_pairs and expected_pairs <= set(
        rows(identity.find_fuzzy_matches(masked_df, 0.7), columns)
    )
