"""The block-max index against plain cosines, and the curve that makes chances of votes."""

import numpy as np

from hexgrowth.llm.toxicity import NEIGHBOURS, BlockMaxIndex, Terms, ToxicityModel, fitted_curve


def made_up_texts(count: int, seed: int) -> list[str]:
    chance = np.random.default_rng(seed)
    ranks = chance.zipf(1.3, (count, 40)) % 900
    return [" ".join(f"w{r}" for r in row[: chance.integers(1, 40)]) for row in ranks]


def test_nearest_examples_equal_all_cosines():
    examples, texts = made_up_texts(700, 1), [*made_up_texts(150, 2), "", "unknown words", None]
    examples[5] = examples[400] = examples[9]  # ties
    examples[7] = ""
    labels = (np.arange(700) % 7 == 0).astype(float)
    terms = Terms(examples)
    vectors = [terms.counted(t) for t in examples]
    index = BlockMaxIndex(vectors, labels, len(terms.number))

    def dense(rows):
        full = np.zeros((len(rows), len(terms.number)))
        for row, (at, times) in zip(full, rows):
            row[at] = times * index.weight[at]
        return full / np.maximum(np.linalg.norm(full, axis=1, keepdims=True), 1e-12)

    asked = [terms.counted(t) for t in texts]
    every = dense(asked) @ dense(vectors).T
    for cosines, (places, found) in zip(every, index.nearest(asked)):
        best = np.sort(cosines[cosines > 0])[::-1][:NEIGHBOURS]
        assert np.allclose(found, best, atol=1e-5)
        assert np.allclose(cosines[index.order[places]], best, atol=1e-5)
        assert len(set(places.tolist())) == len(places)


def test_curve_follows_the_labels():
    odds = np.repeat([-3.0, 0.0, 3.0], 1000)
    labels = np.concatenate([np.arange(1000) < n for n in (10, 100, 900)]).astype(float)
    offset, slope = fitted_curve(odds, labels)
    chance = 1 / (1 + np.exp(-(offset + slope * odds)))
    assert abs(chance.mean() - labels.mean()) < 0.01 and slope > 0


def test_odd_examples():
    for examples in ([], [(1, None, 0)], [(1, "one text", 1), (2, "", 0)]):
        scores = list(ToxicityModel(examples).scores(iter(["one text", "", None])))
        assert all(0 < score < 1 for score, _ in scores) and len(scores) == 3
    assert list(ToxicityModel([]).scores(iter([]))) == []
