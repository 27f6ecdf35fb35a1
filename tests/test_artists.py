"""Test the artist network against brute-force pairwise results. All names are fictional."""

import random
import uuid
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import pytest

from houselights.operators.graphs import page_rank
from houselights.operators.partners import Cooccurrences
from houselights.plans.casts.artists import (
    approx_artists_per_month,
    artist_circles,
    artist_influence_rank,
    find_top_partners,
    build_memberships,
)
from houselights.plans.casts.names import artist_name_resolution
from houselights.session import materialise
from tests.support import make_cast_payload, multiset, cast, event, collect_rows


@pytest.fixture(scope="module")
def casts():
    """Casts of varying sizes, plus a long disconnected chain of duets and an isolated soloist."""
    rng = random.Random(4)
    artists = [f"Artist {i:02}" for i in range(60)]
    sizes = [40, 30, 12, 12, *[rng.randint(1, 6) for _ in range(40)]]
    chain = [f"Link {i:03}" for i in rng.sample(range(300), 300)]
    groups = [rng.sample(artists, size) for size in sizes]
    groups += [chain[start : start + 2] for start in range(299)] + [["Soloist"]] * 2
    return {str(i): group for i, group in enumerate(groups)}


@pytest.fixture(scope="module")
def shared(casts):
    """For each artist, the number of performances shared with each partner."""
    counts = {name: Counter() for group in casts.values() for name in group}
    for group in casts.values():
        for artist, partner in permutations(group, 2):
            counts[artist][partner] += 1
    return counts


@pytest.fixture
def company(site, casts):
    """Land the casts, adding a whitespace-padded duplicate name and non-artist rows to each."""
    non_artist_names = [None, " ", "House Chorus\n"]
    return site.land(
        stored_casts=[
            cast(performance_id, name)
            for performance_id, group in casts.items()
            for name in [*group, f" {group[0]}", *non_artist_names]
        ]
    )


@pytest.mark.parametrize("small_cast", [128, 10, 0])
def test_partners_are_independent_of_small_cast_threshold(
    company, casts, shared, small_cast
):
    appearances = Counter(name for group in casts.values() for name in group)
    expected = Counter(
        (
            name,
            rank,
            partner,
            count,
            count / (appearances[name] + appearances[partner] - count),
        )
        for name, partners in shared.items()
        for rank, (partner, count) in enumerate(
            sorted(partners.items(), key=lambda pair: (-pair[1], pair[0]))[:5], 1
        )
    )
    memberships_df = build_memberships(company.work.casts.read())

    assert (
        collect_rows(find_top_partners(memberships_df, small_cast=small_cast))
        == expected
    )
    assert dict(Cooccurrences(memberships_df, small_cast).counts().collect()) == {
        name: len(partners) for name, partners in shared.items() if partners
    }


def test_irregular_large_casts_are_compared_in_blocks_without_storing_pairs(
    spark, monkeypatch
):
    rng, materialised_dfs = random.Random(7), []
    names = [f"Artist {i:03}" for i in range(300)]
    groups = [rng.sample(names, size) for size in [150] * 20 + [4] * 30]
    pair_counts = {name: Counter() for name in names}
    for artist, partner in (
        pair for group in groups for pair in permutations(group, 2)
    ):
        pair_counts[artist][partner] += 1

    def spy_materialise(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr("houselights.operators.partners.materialise", spy_materialise)
    memberships = [(name, str(i)) for i, group in enumerate(groups) for name in group]
    partners = Cooccurrences(
        spark.createDataFrame(memberships, ["member", "group"]), block_size=64
    )
    assert collect_rows(partners.top(5), "member", "partner", "shared") == Counter(
        (name, *pair)
        for name in names
        for pair in sorted(
            pair_counts[name].items(), key=lambda pair: (-pair[1], pair[0])
        )[:5]
    )
    assert dict(partners.counts().collect()) == {
        name: len(pair_counts[name]) for name in names
    }
    assert max(df.count() for df in materialised_dfs) <= len(names)


def test_circles_match_connected_components_including_long_chains(company, shared):
    expected, unvisited = Counter(), set(shared)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                partner for name in frontier for partner in shared[name]
            } - component
        unvisited -= component
        expected.update((name, min(component), len(component)) for name in component)

    assert collect_rows(company.run(artist_circles)) == expected


def test_influence_matches_brute_force_page_rank(company, shared):
    scores = dict.fromkeys(shared, 1.0)
    for _ in range(20):
        contributions = defaultdict(float)
        for name, partners in shared.items():
            weights = partners or Counter([name])
            for partner, weight in weights.items():
                contributions[partner] += scores[name] * weight / weights.total()
        scores = {name: 0.15 + 0.85 * contributions[name] for name in shared}

    ranked = company.run(artist_influence_rank).collect()
    assert {row.artist_name: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-10
    )
    assert all(row.partner_count == len(shared[row.artist_name]) for row in ranked)


def count_shuffle_rows(spark, action):
    """Run the action and return the number of shuffle records its jobs write."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    # Spark evicts skipped stages from the status store first, and they write no shuffle records.
    retained = filter(sc.statusTracker().getStageInfo, stages)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in retained
    )


@pytest.fixture
def troupes(spark):
    """Memberships for 20 ten-artist casts with 30 performances each, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    member_expr = "concat('Artist ', id % 200) AS member"
    group_expr = "string(id div 10) AS group"
    return materialise(session.range(6000).selectExpr(member_expr, group_expr))


def test_extra_page_rank_iterations_shuffle_scores_but_not_memberships(spark, troupes):
    short_run_rows = count_shuffle_rows(
        spark, lambda: page_rank(troupes, 1, 0.85).collect()
    )
    long_run_rows = count_shuffle_rows(
        spark, lambda: page_rank(troupes, 6, 0.85).collect()
    )
    assert 0 < (long_run_rows - short_run_rows) / 5 < 3 * 200


def test_repeated_pairs_are_aggregated_before_shuffle(spark, troupes):
    counts_df = Cooccurrences(troupes).counts()
    # Separating large casts shuffles the memberships once. The remaining steps must shuffle less.
    assert 0 < count_shuffle_rows(spark, counts_df.collect) < 2 * 6000
    assert dict(counts_df.collect()) == {f"Artist {i}": 9 for i in range(200)}


def test_skewed_cast_is_split_across_partitions_without_changing_scores(
    spark, monkeypatch
):
    pairs = [(f"Artist {i}", "gala") for i in range(400)]
    pairs += [(f"Artist {n}", f"duet {i}") for i in range(1, 50) for n in (0, i)]
    memberships_df = spark.createDataFrame(
        [*pairs, ("Soloist", "recital")], ["member", "group"]
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    materialised_dfs = []
    baseline_scores = dict(page_rank(memberships_df, 5, 0.85).collect())

    def spy_materialise(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr("houselights.operators.graphs.materialise", spy_materialise)
    split_scores = dict(page_rank(memberships_df, 5, 0.85, piece_size=20).collect())
    assert split_scores == pytest.approx(baseline_scores, rel=1e-10)
    assert sum(split_scores.values()) == pytest.approx(401, rel=1e-10)
    partitioned_df = next(df for df in materialised_dfs if "part" in df.columns)
    assert (
        max(size for _, size in partitioned_df.groupBy("part").count().collect()) < 400
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_distinct_artists_are_estimated_within_five_percent(site):
    rng = random.Random(5)
    performances = {
        "1": (1, "2024-06-30 23:30", 7),
        "2": (1, "2024-06-30 22:30", 6),
        "3": (2, "2024-07-02 18:30", 7),
    }
    names_by_performance = {
        perf_id: [f"Artist {rng.randrange(30_000)}" for _ in range(size)]
        for perf_id, size in zip(performances, (20_000, 3, 5000), strict=True)
    }
    site.land(
        stored_events=[
            event("1", None),
            *[
                event(perf_id, start, venue_id=venue)
                for perf_id, (venue, start, _) in performances.items()
            ]
            * 2,
        ],
        stored_casts=[
            cast(perf_id, name)
            for perf_id, names in names_by_performance.items()
            for name in [*names, "House Chorus", None]
        ],
    )
    artists_by_group = defaultdict(set)
    for perf_id, (venue, _, month) in performances.items():
        month_start = date(2024, month, 1)
        for group in (
            ("venue_month", venue, month_start),
            ("month", None, month_start),
            ("all", None, None),
        ):
            artists_by_group[group].update(names_by_performance[perf_id])

    estimates = {
        tuple(row[:3]): row.artist_count
        for row in site.run(approx_artists_per_month).collect()
    }
    assert estimates == pytest.approx(
        {group: len(artists) for group, artists in artists_by_group.items()}, rel=0.05
    )


def test_name_resolution_merges_typos_but_not_similarly_named_artists(site):
    canonical_name = "Zoë Marlowe"
    reformatted = [" Zoë  Marlowe\n", "ZOË MARLOWE", "Zoe Marlowe"]
    misspelt = ["Zoë Marlow", "Zoë Marlowes", "Zoë Marlawe", "Zoë Malrowe"]
    distinct_artists = {"Ada Winter": 6, "Ida Winter": 4, "Jo Li": 8, "Jo Lu": 1}
    name_counts = {
        canonical_name: 9,
        **dict.fromkeys(reformatted + misspelt[1:], 1),
        **distinct_artists,
        None: 1,
        " ": 1,
    }
    site.land(
        stored_casts=[
            cast(str(i), name)
            for name, count in name_counts.items()
            for i in range(count)
        ]
        + [cast("99", "Zoë Barlowe", venue_id=2)],
        api_payloads=[make_cast_payload(50, ("1", misspelt[0], "Lead"))],
    )
    resolved_df = site.run(artist_name_resolution)
    assert collect_rows(
        resolved_df, "written_name", "artist_name", "match_kind"
    ) == multiset(
        *[(name, canonical_name, "reformatted") for name in reformatted],
        *[(name, canonical_name, "misspelt") for name in misspelt],
        *[
            (name, name, "same")
            for name in [canonical_name, *distinct_artists, "Zoë Barlowe"]
        ],
    )


def test_name_resolution_detects_typos_by_role_and_frequency_at_any_name_length(site):
    long_name = "Maria " + "de la Torre " * 16 + "y Fernandez"
    corrections = {"Li Wie": "Li Wei", long_name.replace("Fern", "Fren"): long_name}
    appearances = [("Li Wei", "Lead", range(50)), (long_name, "Lead", range(9))]
    appearances += [(typo, "Lead", [900]) for typo in corrections]
    appearances += [
        ("Ada Winter", "Lead", range(200)),
        ("Ida Winter", "Friend", range(100)),
    ]
    appearances += [
        ("Ava Winter", "Nurse", [7]),
        ("Ada Minter", "Lead", range(300, 340)),
    ]
    appearances += [("Ada Winters", "Ghost", range(400, 403))]
    site.land(
        stored_casts=[
            cast(str(n), name, role) for name, role, ids in appearances for n in ids
        ]
    )

    merged_df = site.run(artist_name_resolution).where("match_kind != 'same'")
    assert (
        dict(merged_df.select("written_name", "artist_name").collect()) == corrections
    )


def test_synthetic_typos_are_resolved_with_high_precision_and_recall(site):
    rng = random.Random(8)
    casts = []
    ground_truth = {}
    first_names = "Ada Ida Ava Eva Bo Jo Carl Karl Marta Maria Li Lu".split()
    surnames = (
        "Winter Minter Hall Hill Marlowe Sato Soto Novak Okafor Berg Burg".split()
    )
    artists = rng.sample(
        [f"{first} {last}" for first in first_names for last in surnames], 100
    )

    def inject_typo(name):
        pos = rng.randrange(1, len(name) - 1)
        letter = rng.choice("cfgjpqxyz")
        replacement = rng.choice(
            [letter + name[pos + 1], name[pos + 1], name[pos + 1] + name[pos]]
        )
        return name[:pos] + replacement + name[pos + 2 :]

    for name in artists:
        roles = [f"Role {rng.randrange(3000)}" for _ in range(2)]
        for _ in range(rng.randint(3, 60)):
            written_name = inject_typo(name) if rng.random() < 0.04 else name
            casts.append(
                cast(str(rng.randrange(2000)), written_name, rng.choice(roles))
            )
            ground_truth.setdefault(
                written_name, written_name if written_name in artists else name
            )

    resolved_df = site.land(stored_casts=casts).run(artist_name_resolution)
    merges = resolved_df.where("match_kind = 'misspelt'").collect()
    true_positives = sum(
        ground_truth[row.written_name] == row.artist_name for row in merges
    )
    assert true_positives >= 0.97 * len(merges)
    assert true_positives >= 0.9 * len(ground_truth.keys() - set(artists)) > 50
