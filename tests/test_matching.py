"""Test match key clustering, fuzzy title matching and studio alias resolution."""

from filmlake import analysis, matching
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    reference_sql_rows,
)


def test_match_keys_cluster_across_adjacent_years_and_title_changes(spark, folder_with):
    data_dir = folder_with(
        raw_movies=[
            (1, "Tide", 1999.0, None),
            (2, "TIDE", 2001.5, 0.5),
            (2, "???", 2001.0, 0.5),
            (None, "Tide", 2003.0, 0.5),
            (None, "Other", 0.0, 0.5),
        ],
        raw_imdb=[
            (None, "Tide!", None, None, 2000, None),
            (None, "Other", None, None, -1, None),
        ],
        raw_rt=[("Ebb", 1981, None, None, None, None)],
        movie_changes=[(1, 2, True, "Ebb", 1980.0, None, None, timestamp_at(0))] * 2,
    )
    linked_keys = ["ebb_1980", "ebb_1981", "tide_1999", "tide_2000", "tide_2001"]
    expected = [(key, "ebb_1980", 5, 2) for key in linked_keys] + [
        ("tide_2003", "tide_2003", 1, 0)
    ]
    expected += [(key, "other_-1", 2, 0) for key in ("other_-1", "other_0")]
    assert_same_rows(matching.film_identity_clusters(spark, data_dir), expected)


def test_approx_similar_titles(spark, tiny):
    titles = {
        title for (title,) in reference_sql_rows(tiny, "match_keys", "normalized_title")
    }
    expected = brute_force.find_similar_pairs(titles)
    actual = collect_sorted_rows(matching.approx_similar_titles(spark, tiny))
    assert (
        set(actual) <= expected
        and len(actual) == len(set(actual)) >= 0.95 * len(expected) > 10
    )


def test_resolves_aliases_without_merging_distinct_studios(spark, folder_with):
    # The studio names are fictional.
    film_counts = {
        "Marrow Lane Pictures": 18,
        "Narrow Lane Pictures": 6,
        "Quill Films": 4,
        "Quill Media": 4,
        "Stage 12 Works": 12,
        "Stage 13 Works": 1,
        "???": 1,
        "!!!": 1,
    }
    aliases = {
        "MARROW LANE PICTURES, Ltd.": "style",
        "Marrów Lane Pictures": "style",
        "Marrow Lane": "dropped_word",
        "Marrow Lane Pictuers": "typo",
        "Marow Lane Pictures": "typo",
        "Marrow Lanne Pictures Inc.": "typo",
        "Marrow Lane Poctures": "typo",
    }
    first_alias, second_alias, third_alias, *imdb_aliases = aliases
    credits = [
        (film_id, name)
        for name, count in film_counts.items()
        for film_id in range(count)
    ]
    data_dir = folder_with(
        raw_studios=[
            *credits,
            (0, first_alias),
            (50, second_alias),
            (51, f" {third_alias} "),
            (52, None),
            (53, " "),
        ],
        raw_imdb=[(None, None, None, None, None, name) for name in imdb_aliases],
    )
    resolved_df = matching.studio_alias_resolution(spark, data_dir)
    actual = {row.spelling: row for row in resolved_df.collect()}
    expected = {name: (name, "nothing") for name in film_counts}
    expected |= {
        name: ("Marrow Lane Pictures", alias_type)
        for name, alias_type in aliases.items()
    }
    assert {
        name: (row.studio, row.differs_by) for name, row in actual.items()
    } == expected
    assert (actual["Marrow Lane"].studio_films, actual["Marrow Lane"].studio_group) == (
        20,
        "major",
    )


def test_aliases_skip_rare_longer_names_and_may_drop_any_word(spark, folder_with):
    # The studio names are fictional.
    film_counts = {
        "Orion": 50,
        "Orion Bakery": 1,
        "Orian": 1,
        "Marrow Lane Pictures": 100,
        "Marrow Lane Pictures Japan": 1,
        "The Quill Film Works": 10,
        "Miravox": 40,
        "Tarn Studios": 30,
        "Studios": 1,
    }
    aliases = {
        "Quill Film Works": ("The Quill Film Works", "dropped_word"),
        "The Quill Works": ("The Quill Film Works", "dropped_word"),
        "Miravxo": ("Miravox", "typo"),
    }
    all_film_counts = film_counts | dict.fromkeys(aliases, 1)
    credits = [
        (film_id, name)
        for name, count in all_film_counts.items()
        for film_id in range(count)
    ]
    resolved_df = matching.studio_alias_resolution(
        spark, folder_with(raw_studios=credits)
    )
    actual = {
        row.spelling: (row.studio, row.differs_by) for row in resolved_df.collect()
    }
    assert actual == {name: (name, "nothing") for name in film_counts} | aliases


def test_rating_recovery_does_not_match_sequels(spark, folder_with):
    titles = {"Night Harbour 2": "Night Harbour 3", "Low Tide II": "Low Tide III"}
    titles["Salt Road 4"] = "Salt Rod 4"
    data_dir = folder_with(
        raw_movies=[(n, title, 2000.0 + n, 0.5) for n, title in enumerate(titles)],
        raw_imdb=[
            (0.0, similar_title, 0.25, "G", 2000 + n, "C")
            for n, similar_title in enumerate(titles.values())
        ],
        raw_rt=[
            (title, 2000 + n, 0.0, "G", 0.75, "C") for n, title in enumerate(titles)
        ],
    )
    recovered_df = analysis.yearly_ratings_after_recovery(spark, data_dir)
    assert collect_sorted_rows(recovered_df) == [(2002, 1, 1, 0.25, 0.5, 0.75)]


def test_merging_aliases_can_promote_studio_to_major_and_keeps_blank_names(
    spark, folder_with
):
    credits = [(film_id, "Marrow Lane") for film_id in range(19)]
    data_dir = folder_with(
        raw_movies=[(film_id, "F", 2000.0, 0.5) for film_id in range(20)],
        raw_studios=[
            *credits,
            (18, "MARROW LANE"),
            (19, "Marrow Lane Ltd. "),
            (0, " "),
        ],
    )
    assert collect_sorted_rows(
        analysis.studio_tiers_after_merging(spark, data_dir)
    ) == [
        ("exact", "major", None, None, 0),
        ("exact", "small", 0.5, 0.0, 20),
        ("merged", "major", 0.5, 0.0, 20),
        ("merged", "small", 0.5, 0.0, 1),
    ]
