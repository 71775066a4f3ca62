"""Approximate and learned jobs checked against exact or brute-force versions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from annuaire.operators import cleaning
from annuaire.operators.clusters import connected_components
from annuaire.plans import analysis, geocoding
from annuaire.plans import cleaning as cleaning_jobs

from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_codes_bounds(spark, scale):
    folder = tables_dir(scale)
    ids = cleaning.identify_codes(cleaning_jobs.actors(spark, folder))
    n = ids.count()
    exact = Counter(r.Code_final for r in ids.select("Code_final").collect() if r.Code_final != "N/A")
    got = {r.Code_final: r for r in analysis.approx_top_codes(spark, folder).collect()}
    for code, f in exact.items():
        if f >= 0.01 * n:
            assert code in got
        if f < 0.005 * n:
            assert code not in got
    for code, r in got.items():
        assert abs(r.approx_rows - exact[code]) <= 0.005 * n
        assert r.share == pytest.approx(r.approx_rows / n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_codes_within_bounds(spark, scale):
    folder = tables_dir(scale)
    exact = {r.nom_departement: r.n_codes for r in geocoding.distinct_actors_by_department(spark, folder).collect()}
    got = {r.nom_departement: r.approx_codes
           for r in geocoding.approx_distinct_codes_by_department(spark, folder).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        assert abs(got[dept] - n) <= (0.1 * n if n >= 100 else 10)


def test_approx_department_share_within_bounds(spark):
    folder = tables_dir("sf0.1")
    counts = {r.nom_departement: r.count_code for r in geocoding.count_by_department(spark, folder).collect()}
    total = sum(counts.values())
    got = {r.nom_departement: r.share for r in geocoding.approx_department_share(spark, folder).collect()}
    assert sum(got.values()) <= 1 + 1e-9
    for dept, c in counts.items():
        if c / total >= 0.005:
            assert abs(got.get(dept, 0.0) - c / total) <= 0.01


def test_sample_rows_per_kind_bounds_and_repeatable(spark):
    folder = tables_dir("sf0.1")
    kinds = Counter(r.Code_present for r in cleaning_jobs.cleaned_actors(spark, folder).select("Code_present").collect())
    first = cleaning_jobs.sample_rows_per_kind(spark, folder, seed=3)
    sampled = Counter(r.Code_present for r in first.collect())
    for kind, n in kinds.items():
        mean = 0.01 * n
        assert mean - 3 * math.sqrt(mean) - 1 <= sampled.get(kind, 0) <= mean + 3 * math.sqrt(mean) + 1
    again = cleaning_jobs.sample_rows_per_kind(spark, folder, seed=3)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_connected_components_against_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 1)]
    vertices = list(range(1, 11))
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        parent[find(a)] = find(b)
    expected = {}
    for v in vertices:
        expected.setdefault(find(v), []).append(v)
    expected = {v: min(group) for group in expected.values() for v in group}
    vdf = spark.createDataFrame([(v, v) for v in vertices], "id int, label int")
    edf = spark.createDataFrame(edges, "src int, dst int")
    got = {r.id: r.component for r in connected_components(vdf, edf).collect()}
    assert got == expected


def _brute_force_clusters(spark, folder):
    ids = cleaning.identify_codes(cleaning_jobs.actors(spark, folder)).where(F.col("Code_final") != "N/A")
    kinds = {}
    for r in ids.select("Code_final", "Code_present").distinct().collect():
        kinds.setdefault(r.Code_final, set()).add(r.Code_present)
    nodes = sorted(kinds)
    parent = {n: n for n in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    def union(a, b):
        parent[find(a)] = find(b)

    siret = [n for n in nodes if any(k.startswith("SIRET") for k in kinds[n])]
    siren = {n for n in nodes if "SIREN" in kinds[n]}
    by_prefix = {}
    for s in siret:
        by_prefix.setdefault(s[:9], []).append(s)
        if s[:9] in siren:
            union(s, s[:9])
    for group in by_prefix.values():
        for other in group[1:]:
            union(group[0], other)
    assoc = spark.read.parquet(f"{folder}/associations.parquet").where(F.col("siret").isNotNull()).collect()
    sirets = set(siret)
    rna_by_upper = {}
    for n in nodes:
        if any(k.startswith("RNA") for k in kinds[n]):
            rna_by_upper.setdefault(n.upper(), []).append(n)
    for a in assoc:
        for r in rna_by_upper.get(a.id.upper(), []):
            if a.siret in sirets:
                union(r, a.siret)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in members.values() for n in g}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters_against_brute_force(spark, scale):
    folder = tables_dir(scale)
    expected = _brute_force_clusters(spark, folder)
    got = {r.Code_final: (r.cluster, r.cluster_size) for r in analysis.actor_identity_clusters(spark, folder).collect()}
    assert got == expected


def test_classifier_laws(spark):
    folder = tables_dir("sf0.01")
    out = analysis.actor_type_classifier(spark, folder).cache()
    n_raw = spark.read.parquet(f"{folder}/actors_raw.parquet").count()
    assert out.count() == n_raw
    labelled = out.where(F.col("label").isNotNull())
    seen = {r.label for r in labelled.select("label").distinct().collect()}
    assert {r.predicted_type for r in out.select("predicted_type").distinct().collect()} <= seen
    accuracy = labelled.agg(F.avg((F.col("label") == F.col("predicted_type")).cast("double"))).first()[0]
    top_share = labelled.groupBy("label").count().agg(F.max("count")).first()[0] / labelled.count()
    assert accuracy >= top_share


def test_classifier_beats_majority_on_held_out_rows(spark):
    from annuaire.operators import classifier

    folder = tables_dir("sf0.1")
    rows = classifier.with_features_input(cleaning.clean_summary(cleaning_jobs.actors(spark, folder)))
    labelled = rows.where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    fold = F.abs(F.xxhash64("source_path", "row_no", "received_at")) % 5
    train, held = labelled.where(fold != 0), labelled.where(fold == 0)
    model = classifier.train(train)
    scored = classifier.predict(model, held)
    accuracy = scored.agg(F.avg((F.col("predicted_type") == F.col("label_text")).cast("double"))).first()[0]
    _, top_share = classifier.majority(train)
    assert accuracy > top_share


def test_classifier_predictions_ignore_row_order_and_declared_type(spark):
    from annuaire.operators import classifier

    folder = tables_dir("sf0.01")
    rows = cleaning.clean_summary(cleaning_jobs.actors(spark, folder))
    features = classifier.with_features_input(rows)
    labelled = features.where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    model_a = classifier.train(labelled)
    model_b = classifier.train(labelled.repartition(5).orderBy(F.rand(3)))
    probe = rows.limit(300)
    twin = probe.withColumn("Type_acteur", F.lit("SOMETHING ELSE"))
    key = ["source_path", "page_no", "row_no", "received_at", "Code"]

    def predicted(model, df):
        out = classifier.predict(model, classifier.with_features_input(df))
        return sorted(((tuple(r[:-1]), r[-1]) for r in out.select(*key, "predicted_type").collect()), key=repr)

    first = predicted(model_a, probe)
    assert first == predicted(model_b, probe)
    assert first == predicted(model_a, twin)
