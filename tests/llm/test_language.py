"""Language identification: held-out accuracy and texts without a language."""

import math
import random
import re
from collections import Counter

from ledgerflow.llm.language import identify_languages, train_languages

#: Made-up languages: each builds its words from syllables of its own, and shares a few words.
SYLLABLES = {"aa": ["ka", "to", "ri"], "bb": ["sch", "un", "eb"], "cc": ["ção", "lh", "io"]}


def text(lang, rng, n=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) if rng.random() < 0.8 else "la" for _ in range(n))


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(1)
    rows = [(i, text(lang, rng), lang) for i, lang in enumerate([*SYLLABLES] * 60)]
    model = train_languages(spark.createDataFrame([*rows[:90], (0, None, "aa"), (0, "x", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    unseen = spark.createDataFrame(rows[90:], "doc_id long, text string, score string")
    got = identify_languages(unseen, model).collect()
    wanted = {i: lang for i, _, lang in rows}
    assert sum(r.lang_pred == wanted[r.doc_id] for r in got) >= 88 and all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_or_known_parts(spark):
    model = train_languages(spark.createDataFrame([("kato", "aa"), ("schun", "bb")], "text string, lang string"))
    rows = [(1, None), (2, ""), (3, "12 ½ _ !\n"), (4, "日本"), (5, "kato " * 50_000), (5, "KATO")]
    got = {(r.doc_id, (r.text or "")[:4]): (r.lang_pred, round(r.score, 3)) for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {got[1, ""], got[2, ""], got[3, "12 ½"]} == {("und", 0)} and got[4, "日本"] == ("aa", 0.5)
    assert got[5, "kato"] == ("aa", 1) and got[5, "KATO"][0] == "aa"


def test_without_labelled_rows_nothing_is_known(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = train_languages(empty)
    assert [r.lang_pred for r in identify_languages(spark.createDataFrame([("kato",)], "text string"), model).collect()] == ["und"]
    assert identify_languages(empty, model).count() == 0


def plain_scores(labelled, texts):
    """Language and probability of each text by the definition: words first, then the longest known n-grams."""
    split = lambda text: re.findall(r"[^\W\d_]+", text.lower())
    parts = lambda word, n: [word] if n == 0 else [x[i : i + n] for x in [f" {word} " if n > 1 else word] for i in range(len(x) - n + 1)]
    languages = sorted({lang for _, lang in labelled})
    counts = {(lang, n): Counter(part for text, of in labelled if of == lang for word in split(text) for part in parts(word, n)) for lang in languages for n in range(6)}
    known = [{part for lang in languages for part in counts[lang, n]} for n in range(6)]
    log = lambda lang, n, part: math.log((counts[lang, n][part] + 0.5) / (sum(counts[lang, n].values()) + 0.5 * len(known[n])))
    for text in texts:
        total = dict.fromkeys(languages, 0.0)
        for word in split(text):
            for n in (0, 5, 4, 3, 2, 1):
                if found := [part for part in parts(word, n) if part in known[n]]:
                    for lang in languages:
                        total[lang] += sum(log(lang, n, part) for part in found) / len(found)
                    break
        best = max(languages, key=lambda lang: (total[lang], [-ord(c) for c in lang]))
        yield best, 1 / sum(math.exp(total[lang] - total[best]) for lang in languages)


def test_scores_equal_their_definition_however_rows_are_spread(spark):
    rng = random.Random(3)
    labelled = [(text(lang, rng), lang) for lang in [*SYLLABLES] * 15]
    unseen = [text(lang, rng, 3) for lang in [*SYLLABLES] * 15] + ["kaxx schyy", "Kato SCHUN", "q"]
    want = list(plain_scores(labelled, unseen))
    for parts in (1, 7):
        model = train_languages(spark.createDataFrame(labelled * parts, "text string, lang string").repartition(parts))
        got = identify_languages(spark.createDataFrame(list(enumerate(unseen)), "id long, text string"), model).orderBy("id").collect()
        assert [(r.lang_pred, round(r.score, 9)) for r in got] == [(lang, round(score, 9)) for lang, score in want]


def test_a_word_kept_for_one_language_counts_in_all(spark):
    rows = [("both", "aa")] * 5 + [("both rare", "bb"), ("many many more words words", "bb")]
    model = train_languages(spark.createDataFrame([(f"{text} {'x' * i}", lang) for i, (text, lang) in enumerate(rows)], "text string, lang string"), features=1)
    row = model.scores[model.rows[0]["both"]]
    assert row[0] > row[1] > model.scores[model.rows[0]["many"]][0]


def test_signs_without_letters_have_no_language(spark):
    model = train_languages(spark.createDataFrame([("kato ²", "aa")], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([("²",)], "text string"), model).first().lang_pred == "und"
