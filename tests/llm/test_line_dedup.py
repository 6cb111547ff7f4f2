"""Cross-site line removal against a plain loop over made-up documents."""

from __future__ import annotations

from collections import defaultdict

from starloom.llm.line_dedup import _without_lines, remove_boilerplate

COMMON = "All rights reserved by the authors of this page."


def expected(rows, min_sites=3):
    sites, seen, out = defaultdict(set), set(), []

    def name(line):
        return " ".join(line.split())

    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[name(line)].add(site)
    for doc_id, text, _, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            short, all_sites = len(name(line).split()) < 5, len({site for _, text, site, _ in rows if (text or "").strip()})
            if name(line) and len(sites[name(line)]) >= (max(3 * min_sites, all_sites / 10) if short else min_sites):
                if name(line) in seen:
                    continue
                seen.add(name(line))
            kept.append(line)
        out.append((doc_id, None if text is None else "\n".join(kept)))
    return out


def test_lines_on_many_sites_stay_once(spark):
    rows = [(i, f"Only here is line number {i}.\n{COMMON}\nShort line.\n  {COMMON} ", f"site{i % 40}", "x") for i in range(200)]
    rows += [(300 + i, "A line that stands on two sites.\n\nend", f"site{i % 2}", None) for i in range(30)]
    rows += [(400 + i, "A line that stands on three  sites.", [None, "a", "b"][i % 3], None) for i in range(9)]
    rows += [(500, None, "a", None), (501, "", None, None), (502, COMMON, "a", None), (503, f"{COMMON}\n" * 3000, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, places string").repartition(5)
    got = remove_boilerplate(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, expected(rows)))
    assert next(r.removed_lines for r in got if r.doc_id == 503) == 3000
    high = remove_boilerplate(docs, min_sites=30).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in high))) == sorted(map(str, expected(rows, 30)))


def test_short_lines_need_a_share_of_all_sites(spark):
    rows = [(i, f"Home\n{'Yes.' if i < 11 else 'No.'}\n\nText {i}", f"site{i}") for i in range(120)]
    rows += [(200 + i, "On eight sites", f"site{i}") for i in range(8)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i in range(120) if "Home" in got[i]] == [0] and [i for i in range(120) if "No." in got[i]] == [11]
    assert all("Yes." in got[i] for i in range(11)) and all(got[200 + i] == "On eight sites" for i in range(8))
    assert got[5] == "Yes.\n\nText 5"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, COMMON, None)] * 2 + [(1, COMMON, "a"), (1, COMMON, "b")], "doc_id long, text string, source string")
    assert sorted(str(r.text) for r in remove_boilerplate(docs).collect()) == ["", ""] + [COMMON] * 2
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_lines_are_removed_by_place(spark):
    rows = [("a\nb\na\n", [0]), ("a\nb\na\n", [3, 1]), ("a", [0]), ("\n\n", [1]), ("x\n" * 50_000, list(range(0, 50_000, 2)))]
    df = spark.createDataFrame(rows, "text string, places array<int>")
    expected = ["\n".join(line for i, line in enumerate(text.split("\n")) if i not in set(places)) for text, places in rows]
    assert [r[0] for r in df.select(_without_lines("text", "places")).collect()] == expected
