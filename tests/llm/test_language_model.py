"""Language model: exact word statistics, and chances equal to those of a plain byte model."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.llm import language_model
from carelake.llm.language_model import ORDERS, score, train


def sentences(n, seed):
    """Texts in three made-up languages, whose words are drawn from syllables."""
    draw = random.Random(seed)
    languages = ["ba ko ri tun mel so é".split(), "ich ve ung ein ß ter lo".split(), "ci ado que ll ra os ñ".split()]
    word = lambda parts: "".join(draw.choices(parts, weights=range(7, 0, -1), k=draw.choice([1, 2, 2, 3, 4])))
    text = lambda parts: " ".join(word(parts) for _ in range(draw.randrange(1, 120)))
    return [text(draw.choice(languages)).capitalize() for _ in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


class PlainModel:
    """Partial matching with dictionaries, one byte after another."""

    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for k in range(ORDERS + 1):
                    self.seen[context[ORDERS - k :]][symbol] += 1

    @staticmethod
    def steps(text):
        data = b"\t" * ORDERS + " ".join(split(text)).encode() + b"\n"
        return [(data[i - ORDERS : i], data[i]) for i in range(ORDERS, len(data))]

    def chance(self, context, symbol):
        chance, excluded = 1.0, set()
        for k in range(ORDERS, -1, -1):
            left = {s: n for s, n in self.seen.get(context[ORDERS - k :], {}).items() if s not in excluded}
            if not left:
                continue
            total = sum(left.values())
            if symbol in left:
                return chance * (left[symbol] - 0.5) / total
            chance *= len(left) / 2 / total
            excluded |= set(left)
        return chance / 256

    def score(self, text):
        return sum(math.log10(self.chance(*step)) for step in self.steps(text))


def as_df(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)


@pytest.mark.parametrize("share", [None, 0.01])
def test_scores_equal_a_plain_model(spark, monkeypatch, share):
    """However many runs and words travel by broadcast, every token gets the same chance."""
    if share:
        monkeypatch.setattr(language_model, "RUN_SHARE", share)
        monkeypatch.setattr(language_model, "WORD_SHARE", share)
    learned = sentences(300, 1) + [None, "", " \n", "a\0b \t c "]
    fresh = sentences(40, 2) + [None, "", "zq \t ZQ", " a  b ", "日本 語", "x" * 20_000, "a " * 20_000] + learned[:5]
    model, plain = train(as_df(spark, learned).select("text")), PlainModel(learned)
    seen = Counter(w for t in learned for w in [*split(t), None])
    tokens, distinct = sum(seen.values()), len(seen)
    got = {r.doc_id: r for r in score(as_df(spark, fresh), model).collect()}
    assert len(got) == len(fresh)
    for i, text in enumerate(fresh):
        found, r = [*split(text), None], got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(w in seen for w in found), tokens)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (tokens + distinct + 1)) for w in found))
        assert r.score == pytest.approx(plain.score(text))


def test_better_than_word_frequencies_on_new_texts(spark):
    model = train(as_df(spark, sentences(1200, 1)).select("text"))
    r = score(as_df(spark, sentences(60, 2)), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert r[0] > r[1]


def test_chances_of_all_bytes_add_up_to_one():
    plain = PlainModel(["ab ac ad ba bab abba cab dab"])
    for context in (b"ab ac", b"zzzab", b"\t\t\t\t\t", b"zzzzz"):
        assert 0.9 < sum(plain.chance(context, s) for s in range(256)) <= 1 + 1e-9


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = train(df.limit(0).select("text"))
    r = score(df, model).first()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (3, 0, 0) and r.score == pytest.approx(-4 * math.log10(256))
    assert score(df.limit(0), model).select(F.count("*")).first()[0] == 0
