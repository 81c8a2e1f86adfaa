"""Token counts, quality and language on small rows and held-out documents."""

import os
import random

from pyspark.sql import functions as F

from tests.llm.helpers import no_documents, odd_documents
from tidemark.llm import language, quality, token_counts
from tidemark.llm.text import split_words


def test_token_counts_equal_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer, models

    pieces = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = list(pieces.items()) + [(f"<0x{i:02X}>", -100.0) for i in range(256)] + [("<unk>", -1000.0)]
    oracle = Tokenizer(models.Unigram(names, len(names) - 1, byte_fallback=True))
    text = "The quick brown foxes aren't jumping over Übergrößenträger, naïve 漢 words; 1234567 times."
    trie = token_counts.PrefixTrie(pieces)
    for word in split_words(text):
        assert trie[word] == len(oracle.encode("▁" + word).ids), word


def test_counts_stay_the_same_after_a_new_start_and_in_long_words(monkeypatch):
    from tokenizers import Tokenizer, models

    rng = random.Random(4)
    letters = "abcdé漢"
    pieces = {"▁": -2.0, **{c: -rng.uniform(3, 6) for c in letters[:5]}}
    pieces |= {"".join(rng.choice(letters) for _ in range(rng.randint(2, 6))): -rng.uniform(2, 9) for _ in range(400)}
    names = list(pieces.items()) + [(f"<0x{i:02X}>", -100.0) for i in range(256)] + [("<unk>", -1000.0)]
    oracle = Tokenizer(models.Unigram(names, len(names) - 1, byte_fallback=True))
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(2000)]
    trie = token_counts.PrefixTrie(pieces)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 900)
    expected = {w: len(oracle.encode("▁" + w).ids) for w in words if "漢" not in w}
    for n, (word, count) in enumerate(expected.items()):
        assert trie[word] == count == trie._long_word(word)
        if n % 100 == 99:
            trie.start_anew()
            assert trie.nodes == 1 and len(trie) <= 900
    for word in words:
        assert trie[word] == trie._long_word(word)
    long = "abcdé" * 100_000
    assert trie[long] > 0 and long not in trie and trie.nodes < 50_000


def test_token_counts_of_odd_rows(spark):
    pieces = {"▁word": -1.0, "▁": -3.0, "w": -4.0, "o": -4.0}
    rows = odd_documents(spark).select("doc_id", token_counts.token_count(F.col("text"), pieces).alias("n")).collect()
    found = {r["doc_id"]: r["n"] for r in rows}
    assert len(rows) == 10 and (found[1], found[2], found[3], found[4]) == (0, 0, 0, 1)
    assert no_documents(spark).select(token_counts.token_count(F.col("text"), pieces)).collect() == []


def test_quality_is_learned_for_held_out_documents(spark, sf01):
    scored = quality.document_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    rows = scored.where("held_out AND quality IS NOT NULL").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_quality_gradients_match_differences():
    import numpy as np

    rng = np.random.default_rng(1)
    model = quality.fit([rng.random((3, quality.N_FEATURES)) for _ in range(4)], np.array([0.0, 1, 1, 0]), epochs=1)
    x, doc, y = rng.random((6, quality.N_FEATURES)), np.array([0, 0, 0, 1, 1, 2]), np.array([1.0, 0, 1])

    def loss():
        p = model.forward(x, doc, 3)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for weights, gradient in zip(model.parts(), model.gradients(x, doc, y)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[place] += 1e-5
        above = loss()
        weights[place] -= 2e-5
        below = loss()
        weights[place] += 1e-5
        assert abs((above - below) / 2e-5 - gradient[place]) < 1e-5


def test_quality_of_odd_rows_lies_between_0_and_1(spark):
    labels = spark.createDataFrame([(4, 1), (7, 0), (7, 0), (None, 1), (99, None)], "doc_id long, quality int")
    for usable in (labels, labels.limit(0)):
        model = quality.train_on_labels(odd_documents(spark), usable)
        scores = [r[0] for r in odd_documents(spark).select(quality.quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)


def test_suffix_automaton_accepts_just_the_substrings():
    random.seed(3)
    text = [random.randrange(3) for _ in range(60)]
    follow = language.suffix_automaton(text)

    def accepts(part):
        state = 0
        for s in part:
            if s not in follow[state]:
                return False
            state = follow[state][s]
        return True

    substrings = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    assert all(map(accepts, substrings))
    for _ in range(500):
        part = tuple(random.randrange(3) for _ in range(random.randrange(1, 7)))
        assert accepts(part) == (part in substrings)


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    samples = language.language_samples(docs)
    assert set(samples) == {"en", "la"}
    found = docs.select("doc_id", language.predict_language(F.col("text"), samples).alias("p")).select("doc_id", "p.*").collect()
    by_id = {r["doc_id"]: r["language"] for r in found}
    assert len(found) == 10 and (by_id[1], by_id[2], by_id[3], by_id[7]) == ("und", "und", "und", "la")
    none = docs.select(language.predict_language(F.col("text"), {})["language"]).distinct().collect()
    assert [r[0] for r in none] == ["und"]
    assert language.language_samples(no_documents(spark)) == {}


def test_phrases_equal_a_plain_greedy_parse():
    rng = random.Random(6)
    samples = (("aa", "abracadabra banana cab " * 3), ("bb", "".join(rng.choice("abcd ") for _ in range(500))))
    parser = language.CrossParser(samples)
    texts = ["", "a", "".join(rng.choice("abcdx ") for _ in range(3000)), "ab" * 400, "banana " * 200 + "x"]
    counts = parser.phrases([language._letters(t) for t in texts])
    clean = lambda text: "".join(map(chr, language._letters(text)))
    for row, text in zip(counts, texts):
        text = clean(text)
        for count, (_, sample) in zip(row, samples):
            sample, phrases, at = clean(sample), 0, 0
            while at < len(text):
                start = at + (text[at] not in sample)  # such a letter goes with the phrase after it
                at = max(start, at + 1)
                while at < len(text) and text[start : at + 1] in sample:
                    at += 1
                phrases += 1
            assert count == phrases


def test_texts_without_letters_have_no_language(spark):
    texts = ["\U0001f600", "\U0001f680 42 \U0001f680", "12:30", None, "\U00020000"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select(language.predict_language(F.col("text"), {"en": "some words", "fr": "des mots"}).alias("p")).collect()
    assert [r["p"]["language"] for r in found] == ["und"] * 4 + ["en"]


def test_equal_rows_and_missing_ids_give_a_bounded_sample(spark):
    rows = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("the same text").alias("text"), F.lit("en").alias("lang"))
    assert language.language_samples(rows) == {"en": "the same text"}


def test_samples_are_whole_texts_within_their_room(spark):
    texts = [("en", f"text number {n} " * (1 + n % 300)) for n in range(2000)]
    texts += [("zh", "\u6587\u5b57" * 20_000), ("zh", "\u5b57" * 15_000)]  # all longer than a sample
    samples = language.language_samples(spark.createDataFrame(texts, "lang string, text string"))
    assert samples["zh"] == "\u5b57" * 15_000
    assert language.SAMPLE_BYTES / 2 < len(samples["en"]) <= language.SAMPLE_BYTES + language.SAMPLE_DOCS
    left = samples["en"]
    for text in sorted({t for lang, t in texts if lang == "en"}, key=len, reverse=True):
        left = left.replace(text, "", 1)
    assert not left.strip()
