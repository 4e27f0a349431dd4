from ledgerlens.llm.templates import drop_recurring_lines

from .conftest import ODD

# Made-up words without digits, all different.
WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("lin", "mar", "nos", "rek", "tis")]


def kept(make_docs, texts):
    rows = drop_recurring_lines(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    return [r["doc_id"] for r in rows if r["n_dropped"] == 0]


def test_recurring_templates_stay_once(make_docs):
    prose = "own line number {} of a text that nobody else wrote in this way {}"
    names = "anna bert carl dora emil fritz gina hans ida jens kurt lena".split()
    rows = []
    for i in range(12):
        words = " ".join(chr(97 + i) + chr(97 + j) for j in range(12))
        rows.append((i, f"{words}\nPage {i} of 12 was printed on 2024-01-{i:02}\n"
                        f"This article was kindly written for all of you by {names[i]}\nshort line {names[i]}", "en", "a"))
    got = {r["doc_id"]: r for r in drop_recurring_lines(make_docs(rows)).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["n_dropped"] == 0
    for i in range(1, 12):
        first, *_, last = rows[i][1].split("\n")
        assert got[i]["text"] == f"{first}\n{last}" and got[i]["n_dropped"] == 2 and got[i]["n_lines"] == 4
    few = make_docs([(i, prose.format("x", names[i]), "en", "a") for i in range(9)])
    assert drop_recurring_lines(few).where("n_dropped > 0").count() == 0


def test_every_template_of_a_leaf_is_found(make_docs):
    texts = [f"This article was {('written', 'checked')[i % 2]} by {WORDS[i // 2]}" for i in range(600)]
    assert sorted(kept(make_docs, texts)) == [0, 1]


def test_lines_with_the_same_beginning_are_no_template(make_docs):
    texts = [f"It is a {WORDS[i]} {WORDS[-i - 1]}" for i in range(40)]
    texts += [f"It is a {WORDS[i]} {WORDS[-i - 1]} {WORDS[i + 50]}" for i in range(40)]
    assert len(kept(make_docs, texts)) == 80


def test_fields_anywhere_in_the_line(make_docs):
    line = "This article was written by {} for the daily paper in {}"
    assert kept(make_docs, [line.format(WORDS[i], WORDS[-i - 1]) for i in range(300)]) == [0]
    assert kept(make_docs, [line.format(WORDS[i % 20], WORDS[-(i % 15) - 1]) for i in range(300)]) == [0]


def test_short_lines_recur_as_a_whole(make_docs):
    texts = [f"All rights reserved.\n\nBy {WORDS[i]}" for i in range(12)]
    rows = drop_recurring_lines(make_docs([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {
        i: t if i == 0 else t.split("\n", 1)[1] for i, t in enumerate(texts)}


def test_same_long_lines_stay_once_however_few(make_docs):
    line = "This program is free software and comes without any warranty"
    assert kept(make_docs, [line, line, "Another line of six words here"]) == [0, 2]


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    rows = drop_recurring_lines(odd_docs).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in rows) == sorted((str(r[0]), r[1] or "") for r in ODD)
    assert drop_recurring_lines(make_docs([])).count() == 0
