import numpy as np

from hivewatch.llm.whitening import fit_whitening, whiten


def test_whitened_vectors_match_a_full_decomposition(spark):
    draw = np.random.default_rng(1)
    x = np.floor(64 * draw.standard_normal((300, 24)) @ np.diag(np.linspace(3, 1, 24))).astype(int) + 10**6
    x[20:60] = x[20]
    rows = [(i, v.tolist(), "old") for i, v in enumerate(x)]
    odd = [(400, None, ""), (401, [], ""), (402, [1, None], ""), (403, [5] * 3, ""), (None, x[0].tolist(), "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, whitened string")
    x = np.vstack([x, x[0]])
    for kind in ("long", "double"):
        vectors = table.withColumn("v", table.v.cast(f"array<{kind}>"))
        fit = fit_whitening(vectors, "v", components=5)
        centred = x - x.mean(axis=0)
        values, axes = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / len(x)))
        assert fit.n == 301 and fit.sums.tolist() == x.sum(axis=0).tolist() and fit.identity_error < 1e-9
        assert np.allclose(fit.variances, values[:5], rtol=1e-9) and np.isclose(fit.total_variance, values.sum())
        found = {r.vec_id: r.whitened for r in whiten(vectors, fit, "v").collect()}
        expected = centred @ axes[:, :5] / np.sqrt(values[:5])
        given = np.array([found[i] for i in range(300)])
        assert np.allclose(given * np.sign((given * expected[:300]).sum(axis=0)), expected[:300], atol=1e-6)
        assert all(found[i] is None for i in range(400, 404)) and np.allclose(found[None], found[0])


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0, 4.0]), (2, [4.0, 6.0, 8.0])], "vec_id long, embedding array<double>")
    fit = fit_whitening(table)
    assert len(fit.variances) == 1
    assert sorted(round(r.whitened[0], 9) for r in whiten(table, fit).collect()) == [-1, 1]
    same = fit_whitening(table.where("vec_id = 1"))
    assert same.n == 1 and [r.whitened for r in whiten(table, same).collect()] == [[], []]
    assert [r.whitened for r in whiten(table, fit_whitening(table.limit(0))).collect()] == [None, None]
