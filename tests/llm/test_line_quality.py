import re
from collections import Counter

from wxledger.llm.line_quality import document_quality, quality_verdicts
from wxledger.session import read_table

SCHEMA = "doc_id long, text string, source string, _host string"


def statistics(text):
    """The word statistics of one text, by plain loops."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def measured(result):
    return {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in result.collect()
    }


def test_statistics_match_plain_loops(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    found = measured(document_quality(spark, mid_dir))
    assert found == {r.doc_id: statistics(r.text) for r in docs.collect()}


def test_odd_texts(spark):
    # Texts made up for the test.
    eight = " ".join("abcdefgh")
    texts = [None, "", " \n\t ", "one", f"{eight} {eight}", f"{eight} x {eight} {eight}\n\n \n", "a\x0bb\x0cc d", "w " * 5000]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] * 2
    result = quality_verdicts(spark.createDataFrame(rows, SCHEMA))
    assert result.count() == len(rows)
    assert measured(result) == {i: statistics(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in result.collect() if r.n_words < 20)


def test_boilerplate_rejects_documents_but_not_copies(spark):
    # Made-up lines: a menu that every page of one host carries, and copies of one article.
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(25))
    menu = "\n".join(" ".join(f"menu{chr(97 + j)}{chr(97 + k)}" for k in range(20)) for j in range(4))
    rows = [(i, f"{own(i)}\n{menu}", "a", "") for i in range(30)]
    rows += [(100 + i, f"{own(i)} {own(i + 100)} {own(i + 200)}\n{own(i + 300)}", "a", "") for i in range(30)]
    rows += [(200 + i, f"{own(400)}\n{own(401)}\n{own(402)}", "a", "") for i in range(40)]
    rows += [(300, f"{own(500)}\n{menu}", "b", "")]
    result = quality_verdicts(spark.createDataFrame(rows, SCHEMA), max_share=0.15, max_boilerplate=0.6)
    kept = {r.doc_id: r.kept for r in result.collect()}
    assert [i for i in range(30) if kept[i]] == [0]
    assert all(kept[i] for i in kept if i >= 100)


def test_boilerplate_lines_leave_the_text(spark):
    # Made-up pages: a numbered footer that all pages of a host carry, below lines of their own.
    own = lambda i: "\n".join(" ".join(f"w{chr(97 + i)}{chr(97 + j)}{chr(97 + k)}" for k in range(15)) for j in range(3))
    rows = [(i, f"{own(i)}\n\n Page {i} of 25\nend {chr(97 + i)}", "a", f"x{i}") for i in range(25)]
    rows += [(30, f"{own(25)}\nPage 1 of 25", "b", "x30"), (31, None, "b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = quality_verdicts(docs, max_share=0.15, carried=["source", "_host"]).collect()
    texts = {i: text if i in (0, 30, 31) else f"{own(i)}\n\nend {chr(97 + i)}" for i, text, _, _ in rows}
    assert {r.doc_id: r.text for r in result} == texts
    assert sorted((r.doc_id, r.source, r._host) for r in result) == [(i, a, b) for i, _, a, b in rows]
    assert all(r.kept for r in result if r.doc_id != 31)


def test_verdicts_match_plain_loops(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    share, least, most = 0.02, 3, 0.3
    lines, texts, first = {}, {}, {}
    rows = docs.select("doc_id", "text", "source").collect()
    plain = lambda line: re.sub("[0-9]+", "0", line.strip(" \t\n\x0b\x0c\r")).lower()
    for r in rows:
        lines[r.doc_id] = {plain(x) for x in (r.text or "").split("\n")} - {""}
        texts.setdefault(r.source, set()).add(r.text)
    holders = {}
    for r in rows:
        for line in lines[r.doc_id]:
            holders.setdefault((r.source, line), set()).add(r.text)
            first[r.source, line] = min(r.doc_id, first.get((r.source, line), r.doc_id))
    expected = {}
    for r in rows:
        gone = [
            x
            for x in lines[r.doc_id]
            if len(holders[r.source, x]) > max(least, share * len(texts[r.source])) and first[r.source, x] != r.doc_id
        ]
        words, _, _, _, repeated = statistics(r.text)
        good = words >= 20 and repeated * 100 <= words * 30
        expected[r.doc_id] = (sum(map(len, gone)), good and sum(map(len, gone)) <= most * sum(map(len, lines[r.doc_id])))
    found = quality_verdicts(docs, max_share=share, min_documents=least, max_boilerplate=most).collect()
    assert {r.doc_id: (r.boilerplate_chars, r.kept) for r in found} == expected
    assert any(n for n, _ in expected.values())


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []
