"""Entity resolution for students with multiple ids across districts and years."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.grain import STUDENT_KEY, CROSS_YEAR_STUDENT_KEY
from rollbook.operators.graphs import add_components
from rollbook.operators.relational import prevent_pushdown, join_lookup
from rollbook.runtime import materialize, get_shuffle_partitions

_IDENTITY_COLUMNS = ["first_name", "last_name", "birth_date", "state_student_id"]
_IDENTITIES_PER_SLICE = 100

# Accented Latin letter -> its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def link_students(students: DataFrame) -> DataFrame:
    """Transitively link rows that share a local id, a state id, or a name and birth date.

    Each connected component is one person, identified by its minimum (tenant, student id) pair.
    """
    students = materialize(students.select(*STUDENT_KEY, *_IDENTITY_COLUMNS))
    first_name, last_name = (
        F.lower(F.trim(name)) for name in ("first_name", "last_name")
    )
    name_birth_key = F.when(
        (first_name != "") & (last_name != "") & F.isnotnull("birth_date"),
        F.to_json(F.array(first_name, last_name, F.col("birth_date").cast("string"))),
    )
    state_id = F.nullif("state_student_id", F.lit(""))
    with_components = add_components(
        students, CROSS_YEAR_STUDENT_KEY, [state_id, name_birth_key]
    )
    persons = with_components.groupBy("component").agg(
        F.min(F.struct(*CROSS_YEAR_STUDENT_KEY)).alias("person"),
        F.count("*").alias("person_rows"),
        F.count_distinct("tenant_code").alias("person_tenants"),
    )
    return join_lookup(with_components, persons, ["component"]).selectExpr(
        *STUDENT_KEY,
        "person.tenant_code AS person_tenant_code",
        "person.student_id AS person_student_id",
        "person_rows",
        "person_tenants",
    )


def find_fuzzy_matches(students: DataFrame, min_score: float) -> DataFrame:
    """Return likely duplicate student pairs across tenants, with a match score from 0 to 1.

    An *identity* is a first name, surname, birth date and state id. Its *blocking keys* (the
    ``spelling`` column) are the name plus the birth date, the name plus the state id, and the state
    id alone. Name keys use both the full surname and each part of a compound one. Two identities
    are scored if they share a blocking key or have name keys that differ by one typo.

    Students with identical identities get the same scores. Each is paired with one representative
    student of every matching identity, and ``alike_students`` is the size of the larger group.
    A placeholder identity therefore produces one row per student rather than one per pair.
    """
    latest_students = students.groupBy(*CROSS_YEAR_STUDENT_KEY).agg(
        *(
            F.max_by(column, F.when(F.isnotnull(column), F.col("api_year"))).alias(
                column
            )
            for column in _IDENTITY_COLUMNS
        )
    )
    name_tokens = (
        _split_name("first_name").alias("first"),
        _split_name("last_name").alias("last"),
    )
    student_identities = materialize(
        latest_students.select(
            F.struct(*name_tokens, "birth_date", "state_student_id").alias("identity"),
            F.struct(*CROSS_YEAR_STUDENT_KEY, *_IDENTITY_COLUMNS).alias("student"),
        )
    )
    identities = student_identities.groupBy("identity").agg(
        F.min("student").alias("least"),
        F.max("student").alias("greatest"),
        F.count("*").alias("alike_students"),
    )
    matches = (
        _generate_candidates(identities)
        .withColumn(
            "score", prevent_pushdown(_match_score(F.col("identity"), F.col("match")))
        )
        .where(F.col("score") >= min_score)
    )
    # Checking the match's min and max student is enough: if both are in this tenant, all are.
    representative = F.expr(
        "IF(least.tenant_code != student.tenant_code, least, greatest)"
    )
    pairs = (
        join_lookup(student_identities, matches, ["identity"], "inner")
        .withColumn("other", representative)
        .where("other.tenant_code != student.tenant_code")
        .groupBy(
            F.least("student", "other").alias("a"),
            F.greatest("student", "other").alias("b"),
        )
        .agg(
            F.max("alike_students").alias("alike_students"),
            F.max("score").alias("score"),
        )
    )
    output_columns = [*CROSS_YEAR_STUDENT_KEY, *_IDENTITY_COLUMNS]
    return pairs.select(
        *(F.col(f"a.{column}") for column in output_columns),
        *(F.col(f"b.{column}").alias(f"match_{column}") for column in output_columns),
        "alike_students",
        "score",
    )


def _generate_candidates(identities: DataFrame) -> DataFrame:
    """Pair each ``identity`` with every ``match`` that has an equal or similar blocking key.

    Self-pairs are included. The join is salted by ``slice`` to spread common names across tasks.
    """
    keyed = identities.select("*", "identity.*").withColumn(
        "spelling", F.explode(_blocking_keys())
    )
    keyed = materialize(keyed.select(*identities.columns, "spelling"))
    salt_counts = keyed.groupBy("spelling").agg(
        F.ceil(F.count("*") / _IDENTITIES_PER_SLICE).alias("slices")
    )
    similar_keys = _find_similar_blocking_keys(
        salt_counts.select("spelling").where("startswith(spelling, 'name ')")
    )
    salted_key_pairs = (
        similar_keys.union(salt_counts.select("spelling", "spelling"))
        .join(salt_counts.withColumnRenamed("spelling", "near"), "near")
        .selectExpr("spelling", "near", "explode(sequence(0, slices - 1)) AS slice")
    )
    salted_matches = (
        join_lookup(keyed, salt_counts, ["spelling"], "inner")
        .withColumn("slice", F.pmod(F.xxhash64("identity"), "slices"))
        .withColumnsRenamed({"identity": "match", "spelling": "near"})
    )
    probes = join_lookup(
        keyed.select("identity", "spelling"), salted_key_pairs, ["spelling"], "inner"
    )
    return (
        probes.join(salted_matches, ["near", "slice"])
        .select("identity", "match", "least", "greatest", "alike_students")
        .distinct()
    )


def _split_name(name: str) -> Column:
    normalized = F.translate(
        F.lower(name),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(normalized, "['’]", ""), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.when(F.size(tokens) > 0, tokens)


def _blocking_keys() -> Column:
    surnames = (
        "array_distinct(array_append(coalesce(last, array()), array_join(last, '')))"
    )
    state_id = "nullif(state_student_id, '')"

    def build_name_keys(suffix_expr: str) -> str:
        key_expr = (
            f"concat('name ', array_join(first, ''), ' ', surname, ' ', {suffix_expr})"
        )
        return f"transform({surnames}, surname -> {key_expr})"

    name_keys = f"concat({build_name_keys('birth_date')}, {build_name_keys(state_id)})"
    return F.array_compact(
        F.expr(f"array_append({name_keys}, concat('id ', {state_id}))")
    )


def _find_similar_blocking_keys(blocking_keys: DataFrame) -> DataFrame:
    """Pair each distinct blocking key (``spelling``) with every other similar key (``near``).

    Uses symmetric deletion: strings that differ by one substitution, deletion or transposition
    become equal after deleting at most one character from each. The number of distinct strings
    sharing a deletion variant is bounded by the possible single-character insertions, so the rows
    per join key do not grow with the number of students.
    """
    deletion_variants = blocking_keys.repartition(
        get_shuffle_partitions(blocking_keys.sparkSession)
    ).selectExpr(
        "spelling",
        """explode(array_distinct(transform(
            sequence(1, length(spelling) + 1),
            place -> xxhash64(overlay(spelling PLACING '' FROM place FOR 1))
        ))) AS remainder""",
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    return (
        deletion_variants.hint("merge")
        .join(deletion_variants.withColumnRenamed("spelling", "near"), "remainder")
        .where("spelling != near")
        .select("spelling", "near")
        .distinct()
    )


def _match_score(a: Column, b: Column) -> Column:
    """Return the mean similarity of the four identity fields. A missing field scores 0.5."""
    similarities = [
        _name_similarity(a["first"], b["first"]),
        _name_similarity(a["last"], b["last"]),
        _code_similarity(
            a["birth_date"].cast("string"), b["birth_date"].cast("string")
        ),
        _code_similarity(a["state_student_id"], b["state_student_id"]),
    ]
    return sum(F.coalesce(similarity, F.lit(0.5)) for similarity in similarities) / len(
        similarities
    )


def _name_similarity(a_tokens: Column, b_tokens: Column) -> Column:
    a = F.array_join(a_tokens, "")
    b = F.array_join(b_tokens, "")
    similarity = 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))
    # Squaring separates typos from unrelated names that share a few letters by chance.
    return F.greatest(similarity**2, F.when(F.arrays_overlap(a_tokens, b_tokens), 0.9))


def _code_similarity(a: Column, b: Column) -> Column:
    edit_distance = F.when((a != "") & (b != ""), F.levenshtein(a, b))
    return (
        F.when(edit_distance == 0, 1.0)
        .when(edit_distance <= 2, 0.5)
        .when(edit_distance > 2, 0.0)
    )
