import re

from campuspulse.llm import quality
from campuspulse.llm.quality import QualityLimits

SENTENCE = "The river runs past the old mill and the new bridge before it meets the sea near town."
OTHER = "Boats leave every hour for the islands, where a few people still live from fishing and sheep."


def expected(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            for i in at:
                covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def test_statistics_match_brute_force(spark):
    texts = [None, "", " \t\n\x0b\f\r ", "a", "a " * 7, "a " * 8, "a " * 9, "a b " * 40, "é ñ #|< 𓀀\n\nx\nx\n x\nx",
             f"{SENTENCE}\n{SENTENCE}", f"{SENTENCE} {SENTENCE[::-1]} {SENTENCE}", " a  b", " ".join(map(str, range(3000))),
             " ".join(str(i % 1500) for i in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in quality.judge(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_failing_lines_go_and_clean_documents_stay(spark):
    clean = f"{SENTENCE}\nShort line.\nIt costs 5 % more, says the report on page 7 of the paper."
    menu = f"{SENTENCE} So it goes.\nHome | News | Contact\nAccept all cookies\n{OTHER}"
    shouting = " ".join(f"BUY{i}!!" for i in range(30)) + "\n" + SENTENCE
    docs = spark.createDataFrame([(1, clean, "x"), (2, menu, None), (3, shouting, "y"), (4, "too short", "z"), (1, clean, "x")],
                                 "doc_id int, text string, words string")
    kept = quality.clean(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted([(1, clean, "x"), (1, clean, "x"), (2, f"{SENTENCE} So it goes.\n{OTHER}", None)],
                                            key=lambda r: r[0])
    assert quality.clean(docs, limits=QualityLimits(max_lost=1.0)).filter("doc_id = 3").first().text == SENTENCE
    assert quality.clean(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    plan = quality.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
