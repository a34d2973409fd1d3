"""Discover the unique key and functional dependencies of a noisy table, over any number of columns.

No sampling or estimation is used: a candidate is pruned only when exact counts or an actual pair of rows refute it.
Key discovery uses counterexamples, as in HyUCC (Papenbrock and Naumann, BTW 2017), and dependency discovery is
level-wise, as in TANE (Huhtala et al., 1999). Only statistics per column set or candidate are collected to the driver.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tenderloom.operators.agreement import AgreementCounts, EncodedTable
from tenderloom.operators.dependencies import Dependency, score_dependencies
from tenderloom.operators.lookup import LookupTable
from tenderloom.sources.tables import ensure_parallelism

Columns = tuple[str, ...]
Positions = tuple[int, ...]

# Family-wise error rate across all candidates with the same number of left columns.
_SIGNIFICANCE_LEVEL = 0.01
# Counterexamples beyond this limit are found in a later iteration if they also refute the next candidate key.
_COUNTEREXAMPLE_BATCH_SIZE = 1000


@dataclass(frozen=True)
class Structure:
    """A table's smallest key and each determinant's dependent columns, lowest-cardinality determinant first."""

    key: Columns
    determinants: dict[Columns, Columns]


def find_structure(
    df: DataFrame, tolerance: float, noise_rate: float = 0.03
) -> Structure:
    """Find the smallest key (all columns if there are duplicate rows) and the minimal functional dependencies.

    A dependency is evaluated on rows with a non-null left side, since a null determines nothing. It is accepted if
    each left column reduces the violation rate to below `tolerance` times the rate without that column; halving it is
    enough if the remaining rate is at most `noise_rate`. This avoids spurious dependencies for near-constant columns.
    At most `tolerance` of all rows may be violations, and the result must be statistically significant. If there are
    violations, possible duplicates (up to `noise_rate` of all rows) do not count as supporting evidence.
    A column is excluded from later levels once it is assigned to a determinant's table.
    """
    hashed_cols = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in df.columns
    )
    table = EncodedTable(ensure_parallelism(df, df.columns[0]).select(*hashed_cols))
    key = find_smallest_key(df)
    row_count = table.row_count
    remaining_cols = list(df.columns)
    candidates = [Dependency((), right) for right in remaining_cols]
    scores = _score_candidates(table, candidates)
    accepted: dict[Dependency, int] = {}

    def is_significant(candidate: Dependency, violations: int) -> bool:
        score = scores[candidate]
        baseline_rate = min(
            scores[parent].rate for parent in _get_generalizations(candidate)
        )
        factor = max(tolerance, 0.5) if score.rate <= noise_rate else tolerance
        max_duplicates = noise_rate * row_count if violations else 0
        return (
            score.rate < factor * baseline_rate
            and _chernoff_bound(score, baseline_rate, max_duplicates) * len(candidates)
            <= _SIGNIFICANCE_LEVEL
        )

    def is_valid(candidate: Dependency, totals: Mapping[Dependency, Row]) -> bool:
        violations = totals[candidate].violating_rows
        reduces_violations = all(
            violations < totals[parent].violating_rows
            for parent in _get_generalizations(candidate)
        )
        return (
            reduces_violations
            and violations <= tolerance * row_count
            and is_significant(candidate, violations)
        )

    while candidates := _expand_candidates(candidates, scores, remaining_cols):
        scores |= _score_candidates(table, candidates)
        significant = [
            dep for dep in candidates if is_significant(dep, scores[dep].violations)
        ]
        totals = _score_on_all_rows(table, significant)
        validated = {
            dep: totals[dep].left_values for dep in significant if is_valid(dep, totals)
        }
        accepted |= validated
        for left, right in sorted(validated, key=validated.get):
            if right not in key and {*left, right} <= set(remaining_cols):
                remaining_cols.remove(right)

    determinants: dict[Columns, Columns] = {}
    for left, right in sorted(accepted, key=accepted.get):
        determinants[left] = (*determinants.get(left, ()), right)
    return Structure(key, determinants)


def find_smallest_key(df: DataFrame) -> Columns:
    """Return the smallest unique column combination, preferring leftmost columns on ties. Nulls compare equal.

    When two rows share a candidate key value, any valid key must include a column from their difference set (the
    columns in which they differ). The next candidate is the minimum hitting set of the difference sets found so far.
    """
    columns, difference_sets = df.columns, {tuple(range(len(df.columns)))}
    while () not in difference_sets:
        positions = next(
            min(hitting_sets)
            for size in count(1)
            if (hitting_sets := set(_find_hitting_sets(difference_sets, size)))
        )
        key = [columns[position] for position in positions]
        duplicate_keys = LookupTable(
            df.groupBy(*key)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
            .drop("_rows")
        )
        if not duplicate_keys.row_count:
            return tuple(key)
        min_row, max_row = F.min(F.struct(*columns)), F.max(F.struct(*columns))
        diff_positions = (
            F.when(~min_row[name].eqNullSafe(max_row[name]), index)
            for index, name in enumerate(columns)
        )
        duplicate_groups = duplicate_keys.join(df, key, "left_semi").groupBy(*key)
        differences_df = duplicate_groups.agg(
            F.array_compact(F.array(*diff_positions)).alias("_in")
        )
        smallest_sets = (
            differences_df.select("_in")
            .distinct()
            .orderBy(F.size("_in"))
            .take(_COUNTEREXAMPLE_BATCH_SIZE)
        )
        difference_sets |= {tuple(row[0]) for row in smallest_sets}
    return tuple(columns)


def _find_hitting_sets(
    difference_sets: Collection[Positions], max_size: int, selected: Positions = ()
) -> Iterator[Positions]:
    """Yield sets of at most `max_size` positions that contain `selected` and intersect every difference set."""
    uncovered = [
        diff_set for diff_set in difference_sets if not set(diff_set) & set(selected)
    ]
    if not uncovered:
        yield tuple(sorted(selected))
    elif len(selected) < max_size:
        for position in min(uncovered, key=len):
            yield from _find_hitting_sets(uncovered, max_size, (*selected, position))


def _score_candidates(
    table: EncodedTable, candidates: Sequence[Dependency]
) -> dict[Dependency, AgreementCounts]:
    """Score each candidate on the rows with no nulls in its left columns."""
    return dict(
        zip(candidates, table.agreement(candidates, null_lefts=False), strict=True)
    )


def _get_generalizations(dependency: Dependency) -> list[Dependency]:
    left, right = dependency
    return [
        Dependency(left[:index] + left[index + 1 :], right)
        for index in range(len(left))
    ]


def _expand_candidates(
    current_level: Sequence[Dependency],
    scores: Mapping[Dependency, AgreementCounts],
    columns: list[str],
) -> list[Dependency]:
    """Generate candidates with one more left column, pruning those that cannot improve on a generalization.

    A candidate is pruned if one of its generalizations has no violations, has no two rows that agree (as with a key),
    or has a redundant left column that does not split any group.
    """

    def can_improve(dependency: Dependency) -> bool:
        score = scores[dependency]
        parent_scores = (scores[parent] for parent in _get_generalizations(dependency))
        splits_groups = all(
            (score.tested, score.repeated) != (parent.tested, parent.repeated)
            for parent in parent_scores
        )
        return splits_groups and 0 < score.violations < score.tested

    expandable = {
        dep
        for dep in current_level
        if {*dep.left, dep.right} <= set(columns) and can_improve(dep)
    }
    next_level = (
        Dependency((*left, new_col), right)
        for left, right in expandable
        for new_col in columns[columns.index(left[-1]) + 1 if left else 0 :]
        if new_col != right
    )
    return sorted(
        (
            candidate
            for candidate in next_level
            if expandable.issuperset(_get_generalizations(candidate))
        ),
        key=lambda candidate: (candidate.left, columns.index(candidate.right)),
    )


def _chernoff_bound(
    score: AgreementCounts, baseline_rate: float, max_duplicates: float
) -> float:
    """Return a Chernoff bound on the probability of this few violations if the true rate were `baseline_rate`.

    Duplicate records agree in every column and would overstate the evidence. The per-row factor is therefore floored
    at 0.5, and the first agreement for each left value is ignored, for up to `max_duplicates` rows.
    """
    num_trials = score.tested - min(score.confirmed, max_duplicates)
    rate = score.violations / num_trials if num_trials else 1.0
    if rate >= baseline_rate:
        return 1.0
    baseline_likelihood, observed_likelihood = (
        p**rate * (1 - p) ** (1 - rate) for p in (baseline_rate, rate)
    )
    return max(baseline_likelihood / observed_likelihood, 0.5) ** num_trials


def _score_on_all_rows(
    table: EncodedTable, candidates: Sequence[Dependency]
) -> dict[Dependency, Row]:
    """Score candidates and their generalizations on all rows. Null counts as a value, as in table normalization."""
    dependencies = sorted(
        {
            dependency
            for candidate in candidates
            for dependency in (candidate, *_get_generalizations(candidate))
        }
    )
    totals = score_dependencies(table, dependencies).collect() if dependencies else ()
    return {
        Dependency(tuple(row.left_columns), row.right_column): row for row in totals
    }
