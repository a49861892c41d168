"""Stories, bursts, panels, exposure, silences and misspellings on small invented archives."""

import datetime as dt
import random
import statistics

import pytest

from pressvault.functions.names import name_key_of
from pressvault.operators.attention import (
    category_panel_share,
    organization_category_exposure,
    organization_tone_events,
    outlet_silences,
    theme_bursts,
)
from pressvault.operators.names import misspelled_names, name_keys
from pressvault.operators.stories import story_groups

ARTICLE = ("gkg_record_id string, published_at timestamp_ntz, media_outlet string, tone_avg double, "
           "theme_codes array<string>, organization_names array<string>, person_names array<string>")


def archive(spark, rows):
    """Rows of (day, outlet, themes, organizations, persons), numbered in order."""
    return spark.createDataFrame(
        [(f"{i:05d}", day and dt.datetime.fromisoformat(day), outlet, float(i), themes, orgs, persons)
         for i, (day, outlet, themes, orgs, persons) in enumerate(rows)], ARTICLE).repartition(3)


def stories_by_force(rows, days, min_shared, similarity):
    keys = [{name_key_of(n) for n in orgs + persons} - {""} for _, _, _, orgs, persons in rows]
    dates = [day and dt.date.fromisoformat(day[:10]) for day, *_ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if dates[i] and dates[j] and rows[i][1] and rows[j][1] and rows[i][1] != rows[j][1]
             and abs((dates[i] - dates[j]).days) <= days and len(keys[i] & keys[j]) >= min_shared
             and len(keys[i] & keys[j]) >= similarity * len(keys[i] | keys[j])]
    story = {i: i for link in links for i in link}
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if story[i] != story[j]:
                story[i] = story[j] = min(story[i], story[j])
                changed = True
    return {f"{i:05d}": f"{s:05d}" for i, s in story.items()}


@pytest.mark.parametrize("days, min_shared, similarity", [(2, 2, 0.5), (0, 1, 0.7), (3, 1, 0.2), (1, 3, 1.0)])
def test_stories_equal_brute_force(spark, days, min_shared, similarity):
    random.seed(days)
    names = [f"Name {i}" for i in range(25)]
    rows = []
    for _ in range(150):
        chosen = random.sample(names, random.randrange(0, 6)) + ["Nearly Everyone"] * (random.random() < 0.9)
        chosen = [n.upper() if random.random() < 0.3 else f" {n}" for n in chosen]
        cut = random.randrange(len(chosen) + 1)
        rows.append((f"2020-01-{random.randrange(1, 29):02d}T23:30:00", random.choice("abc"), [], chosen[:cut], chosen[cut:]))
    rows += [("2020-01-05T00:00:00", "ab"[i % 2], [], ["Nearly Everyone", "Copied"], []) for i in range(40)]
    rows += [(None, "a", [], names[:3], []), ("2020-01-05T00:00:00", None, [], names[:3], []), ("2020-01-05T00:00:00", "z", [], [], [""])]
    found = story_groups(archive(spark, rows), days, min_shared, similarity).collect()
    expected = stories_by_force(rows, days, min_shared, similarity)
    assert {r["gkg_record_id"]: r["story_id"] for r in found} == expected and len(found) == len(expected)
    for r in found:
        members = [i for i, s in expected.items() if s == r["story_id"]]
        assert (r["n_articles"], r["n_outlets"]) == (len(members), len({rows[int(i)][1] for i in members}))


def test_links_of_many_similar_articles_stay_few(spark, monkeypatch):
    from pressvault.operators import stories

    n, found, connect = 90, [], stories.connected_components
    monkeypatch.setattr(stories, "connected_components", lambda links: found.append(links.count()) or connect(links))
    rows = [("2020-01-05T00:00:00", f"outlet {i}", [], ["A", "B", "C", "D", f"Own {i}"], []) for i in range(n)]
    assert {(r["story_id"], r["n_articles"]) for r in story_groups(archive(spark, rows)).collect()} == {("00000", n)}
    # All n * (n - 1) / 2 pairs are linked; each of the session's 8 shuffle partitions keeps fewer links than articles.
    assert found[0] < 8 * n


def test_stories_of_an_empty_archive(spark):
    assert story_groups(archive(spark, [(None, None, [], [], [])])).count() == 0


def test_bursts_weigh_empty_months_as_nothing(spark):
    month = lambda m, n, themes: [(f"{m}-10T00:00:00", "a", themes, [], [])] * n
    rows = (month("2018-01", 4, ["old"]) + month("2018-11", 6, ["x"]) + month("2019-02", 2, ["x"]) + month("2019-02", 6, ["new"])
            + month("2019-03", 9, ["x", "x"]) + month("2021-05", 9, ["x"]) + [(None, "a", ["new"], [], [])] * 9)
    got = {(r["theme_code"], str(r["month"])): tuple(r)[2:] for r in theme_bursts(archive(spark, rows), 5, 1.5).collect()}
    # March 2019: 9 of 9 against 8 of 14 in the year before; May 2021 has an empty year before.
    assert got == {("new", "2019-02-01"): (6, 0.75, 0.0, None), ("x", "2019-03-01"): (9, 1.0, 8 / 14, 14 / 8)}


def test_panel_leaves_out_an_outlet_that_misses_one_year(spark):
    rules = spark.createDataFrame([(1, "c", "theme", "T"), (2, "c", "theme", "T"), (3, "d", "organization", "O"), (4, "e", "other", "T")],
                                  "rule_id long, category string, kind string, term string")
    rows = [(f"{year}-03-01T00:00:00", outlet, ["T"] if outlet == "gone" else [], ["O"], [])
            for year, outlet in [(2018, "always"), (2019, "always"), (2020, "always"), (2018, "gone"), (2020, "gone"), (2020, None)]]
    got = {(r["category"], r["month"].year): tuple(r)[2:] for r in category_panel_share(archive(spark, rows), rules).collect()}
    assert got == {("c", 2018): (1, 0, 0.0, 0.5), ("c", 2019): (1, 0, 0.0, 0.0), ("c", 2020): (1, 0, 0.0, 1 / 3),
                   **{("d", y): (1, 1, 1.0, 1.0) for y in (2018, 2019, 2020)}, **{("e", y): (1, 0, 0.0, 0.0) for y in (2018, 2019, 2020)}}


def test_exposure_counts_spellings_of_an_article_once(spark):
    rules = spark.createDataFrame([(1, "c", "theme", "T"), (2, "c", "organization", "ACME")], "rule_id long, category string, kind string, term string")
    rows = [("2020-01-01T00:00:00", "a", ["T"], ["ACME", "Acme ", "acme"], []), ("2020-05-01T00:00:00", "a", [], ["ACME"], []),
            ("2021-05-01T00:00:00", "a", [], ["ACME"], []), (None, "a", ["T"], ["ACME"], [])]
    assert [tuple(r) for r in organization_category_exposure(archive(spark, rows), rules).collect()] == [("acme", 2020, "c", 2, 1, 0.5, 0.0)]


def test_silences_follow_an_outlets_own_rhythm(spark):
    days = ["2020-01-01", "2020-01-02", "2020-01-02", "2020-01-03", "2020-01-09", "2020-01-10"]
    rows = [(f"{d}T12:00:00", "daily", [], [], []) for d in days]
    rows += [("2020-01-05T00:00:00", "once", [], [], []), ("2020-02-01T00:00:00", "rare", [], [], []), ("2019-02-01T00:00:00", "rare", [], [], [])]
    got = {(r["outlet"], str(r["first_date"])): (str(r["last_date"]), *tuple(r)[3:]) for r in outlet_silences(archive(spark, rows), 5).collect()}
    assert got == {("daily", "2020-01-01"): ("2020-01-03", 4, 1.0, 6, True), ("daily", "2020-01-09"): ("2020-01-10", 2, 1.0, 22, False),
                   ("once", "2020-01-05"): ("2020-01-05", 1, None, 27, False), ("rare", "2019-02-01"): ("2020-02-01", 2, 365.0, 0, False)}


def test_tone_events_equal_brute_force(spark):
    random.seed(3)
    start = dt.date(2020, 1, 1)
    rows = [(start + dt.timedelta(random.randrange(60)), random.choice(["ACME", "Acme ", "Other"]), random.gauss(1000, 1e-3))
            for _ in range(300)]
    # Equal tones have no deviation to compare with, though their mean is rounded.
    rows += [(start + dt.timedelta(i), "Flat", 0.1) for i in range(11)] + [(start + dt.timedelta(20), "Flat", 5.0)] * 2
    table = [(str(i), dt.datetime.combine(d, dt.time(23)), "a", tone, [], [name, name.lower()], []) for i, (d, name, tone) in enumerate(rows)]
    table += [("no time", None, "a", 50.0, [], ["ACME"], []), ("no tone", dt.datetime(2020, 2, 1), "a", None, [], ["ACME"], [])]
    got = {(r["name_key"], r["date"]): tuple(r)[2:] for r in
           organization_tone_events(spark.createDataFrame(table, ARTICLE).repartition(3), 20, 5, 2, 1.5).collect()}
    expected = {}
    for key in ("acme", "other", "flat"):
        own = [(d, tone) for d, name, tone in rows if name_key_of(name) == key]
        for day in {d for d, _ in own}:
            now = [t for d, t in own if d == day]
            past = [t for d, t in own if 1 <= (day - d).days <= 20]
            if len(now) >= 2 and len(past) >= 5 and len(set(past)) > 1:
                mean, usual = statistics.fmean(now), statistics.fmean(past)
                deviation = (mean - usual) / (statistics.stdev(past) / len(now) ** 0.5)
                if abs(deviation) >= 1.5:
                    expected[key, day] = (len(now), pytest.approx(mean), len(past), pytest.approx(usual), pytest.approx(deviation, rel=1e-5))
    assert len(expected) > 5 and got == expected


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_misspellings_equal_all_pairs(spark):
    random.seed(7)
    words = sorted({"".join(random.choice("abñ𝄞") for _ in range(random.randrange(1, 6))) for _ in range(120)})
    holders = {w: random.randrange(1, 4) for w in words}
    rows = [("2020-01-01T00:00:00", "a", [], [w.upper(), w], []) for w, n in holders.items() for _ in range(n)]
    rows += [("2020-01-01T00:00:00", "a", [], [], ["zzzz", "zzzy "]), (None, None, [], ["", " "], [])]
    got = {tuple(r) for r in misspelled_names(archive(spark, rows), {"organization": "organization_names", "person": "person_names"}).collect()}
    expected = {("person", "zzzz", "zzzy", 1, 1)}
    for a in words:
        for b in words:
            if one_edit(a, b) and (holders[a], [-ord(c) for c in a] + [1]) < (holders[b], [-ord(c) for c in b] + [1]):
                expected.add(("organization", a, b, holders[a], holders[b]))
    assert got == expected


def test_name_keys_of_odd_lists(spark):
    rows = spark.createDataFrame([(["B  b", "b B", None, " ", "A"], None), (None, None), ([], ["É", "É"])], "a array<string>, b array<string>")
    assert [r[0] for r in rows.select(name_keys("a", "b")).collect()] == [["a", "b b"], [], ["é"]]
