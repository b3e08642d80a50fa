"""Embedding whitening: the leading components of all embeddings, scaled to unit variance.

Vectors are first put on an integer grid, ``floor(SCALE * entry) + OFFSET``, so that copies are
recognised and sums are exact. The *fit list* holds each distinct grid vector once; it is stored in
the session's shared work folder, and every later step reads it from there.

The components are eigenvectors of the fit list's covariance, found by a Jacobi-Davidson search
that never forms that matrix. Each step asks Spark for the covariance times a few directions, as one
pass over the fit list: every task centres its vectors, multiplies, and adds up. The driver holds
only those directions. Correction equations are solved by a few steps of MINRES, all of them in
the same passes; pairs whose residual has reached rounding error are locked.

Defined results: rows whose vector is NULL, empty, of a rarer length than most, or holds NULL or
non-finite entries are left out. Grid values are held within 32 bits. Directions in which the fit
list does not vary have no whitened value and are left out, so equal vectors alone give no rows.
``deviation`` is NULL where it exceeds a long. Repeated rows each get their own, equal rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import free_name, read_table
from linkmart.session import run_dir

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: MINRES steps per correction, and the search space's greatest size in multiples of the components.
INNER_STEPS, SPACE = 3, 4
MAX_ROUNDS = 500

Product = Callable[[np.ndarray], np.ndarray]


def grid(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grid values of all vectors end to end, each vector's length, and whether it can be used."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    finite = np.isfinite(values)
    bad = np.diff(np.concatenate([[0], np.cumsum(~finite)])[np.concatenate([[0], np.cumsum(lengths)])])
    edge = np.iinfo(np.int32)
    values = np.clip(np.floor(SCALE * np.where(finite, values, 0)) + OFFSET, edge.min, edge.max)
    return values.astype(np.int32), lengths, (bad == 0) & (lengths > 0)


def store_fit_list(table: DataFrame, vector_col: str) -> DataFrame:
    """Each distinct grid vector once, written to the shared work folder; only the commonest length."""

    @F.arrow_udf("array<int>")
    def on_grid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values, lengths, usable = grid(vectors)
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pc.if_else(pa.array(usable), pa.ListArray.from_arrays(ends, pa.array(values)), None)

    path = run_dir(table.sparkSession, "fit-list")
    table.select(on_grid(vector_col).alias("x")).where("x is not null").distinct().write.parquet(path)
    fit = table.sparkSession.read.parquet(path)
    sizes = fit.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    return fit.where(F.size("x") == (sizes["dim"] if sizes else 0))


def add_up(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of the fit list. Each task sends one array, added up by place."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
                total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    parts = fit.select("x").mapInArrow(task, f"place long, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def _orthonormal(new: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):
        new = new - against @ (against.T @ new)
        left, size, _ = np.linalg.svd(new / np.maximum(np.linalg.norm(new, axis=0), 1e-300), full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``.

    The columns share each call of ``product``; every column minimises its own residual over the
    directions seen so far.
    """
    norm = lambda m: np.linalg.norm(m, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    solution, older_step, last_step = (np.zeros_like(right) for _ in range(3))
    length = norm(right)
    before, now = np.zeros_like(right), right / safe(length)
    left, coupling = length, np.zeros_like(length)
    # The last two plane rotations, which keep the tridiagonal projection triangular.
    cos_before = cos = np.ones_like(length)
    sin_before = sin = np.zeros_like(length)
    for _ in range(steps):
        image = product(now)
        diagonal = (now * image).sum(axis=0)
        image = image - diagonal * now - coupling * before
        following = norm(image)
        upper2, rest = sin_before * coupling, cos_before * coupling
        upper1, pivot = cos * rest + sin * diagonal, cos * diagonal - sin * rest
        radius = np.hypot(pivot, following)
        cos_before, sin_before, cos, sin = cos, sin, pivot / safe(radius), following / safe(radius)
        step = (now - upper1 * last_step - upper2 * older_step) / safe(radius)
        solution += cos * left * step * (radius > 0)
        left = -sin * left
        older_step, last_step = last_step, step
        before, now, coupling = now, image / safe(following), following
    return solution


def leading_eigenpairs(product: Product, dim: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric ``dim`` x ``dim`` operator, falling, and unit eigenvectors.

    ``product`` applies the operator to the columns of a matrix. The residual of every pair ends within
    rounding error of the largest eigenvalue.
    """
    count = min(count, dim)
    locked, values = np.zeros((dim, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, count)))[0]
    images = product(basis)
    for _ in range(MAX_ROUNDS):
        wanted = count - len(values)
        inner = basis.T @ images
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        ritz, ritz_images = basis @ turn, images @ turn
        residual = ritz_images[:, :wanted] - ritz[:, :wanted] * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        largest = max(abs(theta[0]), values.max(initial=0))
        open_pairs = np.linalg.norm(residual, axis=0) > max(dim, 32) * np.finfo(float).eps * largest
        done = int(np.argmax(open_pairs)) if open_pairs.any() else wanted
        locked, values = np.hstack([locked, ritz[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        ritz, ritz_images, theta = ritz[:, done:], ritz_images[:, done:], theta[done:]
        residual, open_pairs, wanted = residual[:, done:], open_pairs[done:], wanted - done
        found = np.hstack([locked, ritz[:, :wanted]])
        away = lambda m, found=found: m - found @ (found.T @ m)
        shift = theta[:wanted][open_pairs]
        system = lambda m, away=away, shift=shift: away(product(away(m)) - shift * away(m))
        corrections = minres(system, -away(residual[:, open_pairs]), INNER_STEPS)
        if ritz.shape[1] + corrections.shape[1] > SPACE * count:
            ritz, ritz_images = ritz[:, : 2 * count], ritz_images[:, : 2 * count]
        new = _orthonormal(corrections, np.hstack([locked, ritz]))
        if not new.shape[1]:
            noise = np.random.default_rng(seed + len(values)).standard_normal((dim, 1))
            new = _orthonormal(noise, np.hstack([locked, ritz]))
        basis, images = np.hstack([ritz, new]), np.hstack([ritz_images, product(new)])
    raise ArithmeticError(f"{count - len(values)} of {count} components have not settled")


class Whitening:
    """What the fit list yields: its size and sums, the scaled components and how well they whiten it."""

    def __init__(self, fit: DataFrame, components: int = COMPONENTS):
        self.sums = add_up(fit, lambda x: x.sum(axis=0, dtype=np.int64), "long").astype(np.int64)
        self.n = fit.count()
        self.weights, self.explained, self.identity_error = np.zeros((len(self.sums), 0)), np.zeros(0), 0.0
        if not self.n:
            return
        centre, n = self.centre, self.n
        product = lambda m: add_up(fit, lambda x: (b := centre(x)).T @ (b @ m)).reshape(m.shape) / n
        values, vectors = leading_eigenpairs(product, len(self.sums), components)
        varies = values > len(self.sums) * np.finfo(float).eps * max(values[0], 1e-300)
        self.weights = weights = vectors[:, varies] / np.sqrt(values[varies])

        def check(x: np.ndarray) -> np.ndarray:
            b = centre(x)
            y = b @ weights
            return np.append(y.T @ y, (b * b).sum())

        *covariance, spread = add_up(fit, check) / n
        self.explained = values[varies] / spread if spread else values[varies]
        k = weights.shape[1]
        self.identity_error = float(np.abs(np.reshape(covariance, (k, k)) - np.eye(k)).max(initial=0))

    @property
    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """Vectors minus the mean; whole numbers go first, so nothing is rounded off."""
        whole = self.sums // self.n
        part = (self.sums - whole * self.n) / self.n
        return lambda x: (x.astype(np.int64) - whole) - part

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the exact sum of ``(n * x - sums) ** 2``, None beyond a long."""
        off = self.n * x.astype(np.int64) - self.sums
        total = (off * off).sum(axis=1)
        unsure = (off.astype(float) ** 2).sum(axis=1) > 2.0**62
        exact = total.tolist()
        for i in np.flatnonzero(unsure):
            value = sum(v * v for v in off[i].tolist())
            exact[i] = value if value < 2**63 else None
        return exact


def whiten(table: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """The usable rows of ``table`` with a struct column ``whitening``, which replaces one of that name:
    ``deviation`` and ``whitened``, an array with one value per component."""
    dim, centre, weights, deviations = len(model.sums), model.centre if model.n else None, model.weights, model.deviations

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values, lengths, usable = grid(vectors)
            usable &= (lengths == dim) & (dim > 0)
            x = values[np.repeat(usable, lengths)].reshape(-1, max(dim, 1))
            # Rows that are left out take the place after the last usable one, which is NULL.
            place = pa.array(np.where(usable, np.cumsum(usable) - 1, len(x)))
            found = centre(x) @ weights if len(x) else np.zeros((0, weights.shape[1]))
            ends = pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32())
            lists = pa.concat_arrays([pa.ListArray.from_arrays(ends, pa.array(found.ravel())), pa.nulls(1, pa.list_(pa.float64()))])
            off = pa.array([*(deviations(x) if len(x) else []), None], pa.int64())
            yield pa.StructArray.from_arrays([off.take(place), lists.take(place)], ["deviation", "whitened"])

    return table.withColumn("whitening", project(vector_col)).where("whitening.whitened is not null")


def whitened_components(table: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``table`` and component, numbered from 1 by falling variance."""
    model = Whitening(store_fit_list(table, vector_col), components)
    rows = whiten(table.select(id_col, vector_col), model, vector_col)
    place, value = free_name(rows, "place"), free_name(rows, "value")
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(id_col, "whitening", F.posexplode("whitening.whitened").alias(place, value)).select(
        id_col,
        (F.col(place) + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("whitening.deviation").alias("deviation"),
        F.col(value).alias("whitened"),
        F.get(shares, F.col(place)).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def run_embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    return whitened_components(read_table(spark, root, "embeddings"), "vec_id", "embedding")
