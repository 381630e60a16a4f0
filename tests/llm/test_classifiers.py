"""Test the toxicity and quality classifiers: components against their definitions, accuracy on held-out labels."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, pairwise_auc
from wardlens.errors import MissingInput
from wardlens.llm.quality import QualityModel
from wardlens.llm.queries import quality_scores, read, toxicity_model, toxicity_scores
from wardlens.llm.sentences import Sentences
from wardlens.llm.string_kernel import LandmarkKernel
from wardlens.llm.svm import fit_linear_svm, sample_labelled_texts
from wardlens.llm.toxicity import ToxicityModel

# Synthetic test data.
INSULTS = ("blockhead", "nitwit", "numbskull")


@pytest.fixture(scope="module")
def toxicity():
    rng = random.Random(0)
    clean = [generate_text(rng, rng.randint(4, 20)) for _ in range(300)]
    toxic = [
        f"{generate_text(rng, 4)} {rng.choice(INSULTS)} {generate_text(rng, 3)}"
        for _ in range(90)
    ]
    return ToxicityModel.from_texts(pa.array(toxic + clean), np.arange(390) < 90)


@pytest.fixture(scope="module")
def quality():
    rng = random.Random(0)
    texts = [generate_text(rng, 80) for _ in range(200)]
    low_quality = [text.upper().replace(" ", "!! ") for text in texts[:25]] + [
        (text[:5] + "x ") * 40 for text in texts[25:50]
    ]
    return QualityModel.from_texts(
        pa.array(low_quality + texts[50:]), np.arange(200) >= 50
    )


def test_kernel_matches_reference_implementation():
    def pair_weights(word):
        weights = Counter()
        for (i, left), (j, right) in combinations(enumerate(f"^{word}$"), 2):
            weights[left, right] += 0.5 ** (j - i - 1)
        return weights

    def dot(left, right):
        return sum(
            weight * pair_weights(right)[pair]
            for pair, weight in pair_weights(left).items()
        )

    landmarks = ["nitwit", "été", "a"]
    words = ["nitwit", "nitxwit", "étés", "zzz", "a", "漢字"]
    expected = [
        [dot(w, m) ** 2 / dot(w, w) / dot(m, m) for m in landmarks] for w in words
    ]
    kernel = LandmarkKernel(landmarks, decay=0.5, squarings=1)
    assert kernel.similarities(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    gram_matrix = kernel.similarities(pa.array(landmarks))
    features = gram_matrix @ kernel.nystrom_map()
    assert features @ features.T == pytest.approx(gram_matrix, abs=1e-4)


def test_sentences_rejoin_words_split_by_spaces_or_punctuation():
    sentences = Sentences.of(pa.array(["Go go, now! n.i.t\nb a r e 42", "", " x-ray"]))
    words = zip(
        sentences.sentence.tolist(),
        sentences.vocabulary.take(sentences.words).to_pylist(),
    )
    expected_words = {
        (0, "go"),
        (0, "now"),
        (1, "nit"),
        (2, "bare"),
        (3, "xray"),
        (3, "ray"),
    }
    assert {
        (sentence, word) for sentence, word in words if len(word) > 1
    } == expected_words
    assert sentences.text.tolist() == [0, 0, 0, 2]


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    is_positive = x @ [2, -1, 0] + rng.normal(size=200) > 0.5
    fitted_params = np.append(
        *fit_linear_svm([(slice(None), row) for row in x], is_positive, 3, cost=0.5)
    )

    def objective(params):
        margins = np.where(is_positive, 1, -1) * (x @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    assert objective(fitted_params) <= 1.01 * min(
        objective(fitted_params + step) for step in rng.normal(0, 0.1, (500, 4))
    )


def test_obfuscated_insults_are_classified_as_toxic(toxicity):
    # The misspellings are intentional.
    obfuscated = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nit-wit",
        "blockxhead",
        "numbskulll",
        "b1l0o_ckhead",
    ]
    assert (
        toxicity.margins(pa.array([f"bane kilu {word} rate." for word in obfuscated]))
        > 0
    ).all()
    rng = random.Random(1)
    assert (
        toxicity.margins(
            pa.array([generate_text(rng, 200) for _ in range(30)] + ["a night light"])
        )
        < -0.3
    ).all()


def test_long_texts_are_scored_without_truncation(toxicity, quality):
    assert (
        toxicity.margins(pa.array([LONG_TEXT + ". nitwit. blockhead. numbskull."]))[0]
        > 0
    )
    text = generate_text(random.Random(2), 30_000)
    clean_margin, noisy_margin = quality.margins(
        pa.array([text, text + " BA!! NE!! KI!! LU!!"])
    )
    assert noisy_margin < clean_margin


def test_detects_low_quality_text_with_unseen_words(quality):
    margins = quality.margins(
        pa.array(
            [
                "BUY!! CHEAP!! WATCHES!! TODAY!!",
                "deal " * 50,
                generate_text(random.Random(3), 80),
            ]
        )
    )
    assert np.sign(margins).tolist() == [-1, -1, 1]


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_edge_case_rows(request, spark, name):
    model = request.getfixturevalue(name)
    scores = [
        row[0]
        for row in make_edge_case_documents(spark).select(model.score("text")).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert make_documents(spark, []).select(model.score("text")).isEmpty()


def test_save_and_load_preserves_margins(spark, tmp_path, toxicity, quality):
    texts = pa.array(
        ["", "nitxwit ahead", "BUY!! NOW!!", generate_text(random.Random(4), 300)]
    )
    single_class_model = ToxicityModel.from_texts(texts, np.zeros(len(texts), bool))
    for i, model in enumerate([toxicity, quality, single_class_model]):
        model.save(spark, f"{tmp_path}/{i}")
        assert (
            type(model).load(spark, f"{tmp_path}/{i}").margins(texts).tolist()
            == model.margins(texts).tolist()
        )
    for invalid_dir in ("0", "absent"):
        with pytest.raises(MissingInput, match="no saved QualityModel"):
            QualityModel.load(spark, f"{tmp_path}/{invalid_dir}")


def test_drops_only_low_quality_rows(spark, quality):
    docs = make_documents(spark, ["deal " * 50, generate_text(random.Random(3), 80)])
    assert quality.keep_clean(docs, 0.3).collect() == docs.collect()[1:]


def test_drops_only_toxic_rows(spark, toxicity):
    docs = make_edge_case_documents(spark).withColumn(
        "text", F.replace("text", F.lit("first text"), F.lit("nitwit"))
    )
    clean_rows = toxicity.keep_clean(docs, 0.3).collect()
    assert clean_rows == [
        row for row in docs.collect() if "nitwit" not in (row.text or "")
    ]


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = make_documents(spark, [None, *(f"text {i:03}" for i in range(1, 100))])
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (70, None),
        (71, 5),
        (None, 1),
    ]
    labels = make_df(spark, "doc_id long, toxic int", label_rows)
    assert len(sample_labelled_texts(docs, labels, "toxic", 1000, 10**6)[0]) == 60
    assert np.bincount(
        sample_labelled_texts(docs, labels, "toxic", 5, 10**6)[1]
    ).tolist() == [5, 5]
    assert (
        sum(
            map(
                len,
                sample_labelled_texts(docs, labels, "toxic", 1000, 24)[0].to_pylist(),
            )
        )
        == 48
    )


def test_long_texts_do_not_dominate_training_sample(spark):
    docs = make_documents(
        spark, ["long " * 400] * 30 + [f"text {i}" for i in range(10)]
    )
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id > 0)) for doc_id in range(40)],
    )
    sample, is_toxic = sample_labelled_texts(docs, labels, "toxic", 100, 1000)
    assert Counter(zip(map(len, sample.to_pylist()), is_toxic)) == {
        (6, True): 10,
        (2000, True): 1,
        (2000, False): 1,
    }


def test_models_fit_without_labels_return_constant_margins(spark):
    empty_docs = make_documents(spark, [])
    labels = make_df(spark, "doc_id long, quality int, toxic int", [])
    assert ToxicityModel.fit(empty_docs, labels).margins(
        pa.array(["nitwit", ""])
    ).tolist() == [-1, -1]
    assert QualityModel.fit(empty_docs, labels).margins(
        pa.array(["any text", ""])
    ).tolist() == [0, 0]


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy(spark, data_root, query, label):
    sf_dir = str(data_root / "sf0.1")
    scores = query(spark, sf_dir).toPandas()
    assert len(scores) == read(spark, sf_dir, "documents").count()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    held_out = scores[scores.held_out].merge(read(spark, sf_dir, "labels").toPandas())
    assert pairwise_auc(held_out[label], held_out.score) > 0.97
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir):
    docs = read(spark, tiny_dir, "documents")
    labels = read(spark, tiny_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    )
    baseline_model = toxicity_model(docs, labels)
    flipped_model = toxicity_model(docs.repartition(3), flipped_labels)
    assert (
        baseline_model.sentences.weights.tolist()
        == flipped_model.sentences.weights.tolist()
    )
