"""Scoring with saved models, the as-of join and the registry's state, against plain Python."""

from __future__ import annotations

import math
import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from cultivar.operators.asof import asof_join
from cultivar.operators.registry import version_stages
from cultivar.operators.requests import parse_requests
from cultivar.plans import scoring
from cultivar.sources.tables import FEATURES, SCHEMAS, read_table

from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def plain_models(spark, folder):
    models = {}
    for r in read_table(spark, folder, "model_weights").collect():
        models.setdefault(r.run_id, {}).setdefault(r.label, {})[r.term] = r.weight
    return {run: m for run, m in models.items() if all(math.isfinite(w) for terms in m.values() for w in terms.values())}


def plain_answer(model, values):
    """(prediction, confidence), or None when a feature that the model uses isn't finite."""
    values = dict(zip(FEATURES, values)) | {"intercept": 1.0}
    if any(values[t] is None or not math.isfinite(values[t]) for terms in model.values() for t in terms):
        return None
    scores = {label: sum(w * values[t] for t, w in terms.items()) for label, terms in model.items()}
    best = max(sorted(scores), key=scores.get)
    return best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())


def test_registered_model_scores_as_saved(spark, folder):
    models = plain_models(spark, folder)
    held = {}
    for r in version_stages(read_table(spark, folder, "model_events")).filter("stage = 'Production'").collect():
        held[r.model_name] = max(held.get(r.model_name, (0, None)), (r.version, r.run_id))
    usable = {name: v for name, v in held.items() if v[1] in models}
    out = tempfile.mkdtemp(prefix="cultivar-registered-")
    found = scoring.registered_scoring(spark, folder, out_dir=out).collect()
    if not usable:
        assert found == []
        return
    name = min(usable, key=str.encode)
    version, run_id = usable[name]
    want = {r.row_id: plain_answer(models[run_id], [r[f] for f in FEATURES]) for r in read_table(spark, folder, "specimens").collect()}
    assert {r.row_id for r in found} == {i for i, answer in want.items() if answer} and len(found) == len({r.row_id for r in found})
    for r in found:
        assert (r.model_name, r.version, r.run_id, r.prediction) == (name, version, run_id, want[r.row_id][0])
        assert 0 < r.confidence <= 1 and math.isclose(r.confidence, want[r.row_id][1], rel_tol=1e-9)
    rejected = spark.read.json(f"{out}/rejected")
    assert {r.row_id for r in rejected.collect()} == {i for i, answer in want.items() if not answer} and rejected.filter("reason is null").count() == 0


def test_unusable_model_fails_and_writes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cultivar-registered-")
    with pytest.raises(ValueError):
        scoring.registered_scoring(spark, sf0001, model_name="no such model", out_dir=out)
    with pytest.raises(ValueError):
        scoring.batch_scoring(spark, sf0001, model_name="no such model", out_dir=out)
    assert os.listdir(out) == []


def test_requests_meet_the_model_deployed_then(spark, folder):
    models, deployed = plain_models(spark, folder), {}
    for r in read_table(spark, folder, "deployments").collect():
        deployed.setdefault(r.model_name, []).append((r.deployed_at, r.deploy_id, r.version, r.run_id))
    parsed = {r.request_id: r for r in parse_requests(read_table(spark, folder, "score_requests")).collect()}
    answers = {r.request_id: r for r in scoring.answer_requests_job(spark, folder, tempfile.mkdtemp(prefix="cultivar-answers-")).collect()}
    assert set(answers) == set(parsed)
    for i, request in parsed.items():
        before = [d for d in deployed.get(request.model_name, []) if d[0] <= request.received_at]
        version, run_id = max(before, key=lambda d: d[:2])[2:] if before else (None, None)
        error = request.error or (None if run_id in models else "no_model")
        predictions = None if error else [plain_answer(models[run_id], x)[0] for x in request.instances]
        r = answers[i]
        assert (r.version, r.error, r.predictions, r.n_predictions) == (version, error, predictions, len(predictions or []))


def test_asof_join_ties_and_gaps(spark):
    draw, start = random.Random(5), datetime(2026, 1, 1)
    at = lambda: start + timedelta(hours=draw.randint(0, 400))
    rows = [(i, draw.choice("abc"), at()) for i in range(300)]
    events = [(i, draw.choice("ab"), at()) for i in range(60)] + [(60, "b", start + timedelta(days=500))]
    found = asof_join(spark.createDataFrame(rows, "id long, key string, seen timestamp"), spark.createDataFrame(events, "event long, key string, begun timestamp"), "key", "seen", "begun", "event")
    want = {i: max(((t, e) for e, k, t in events if k == key and t <= seen), default=(None, None))[1] for i, key, seen in rows}
    assert {r.id: r.event for r in found.collect()} == want and found.count() == len(rows)


def test_stages_equal_a_replay(spark):
    # A made-up registry log: deletes that come too early, repeated moves, moves away and back.
    draw, start, rows = random.Random(11), datetime(2026, 1, 1), []
    for seq in range(1, 1500):
        model, action = f"m{draw.randint(1, 12)}", draw.choices(["register", "transition", "delete"], [3, 8, 1])[0]
        version = None if action == "register" or (action == "delete" and draw.random() < 0.2) else draw.randint(1, 6)
        stage = draw.choice(["Staging", "Production", "Production", "Archived", "None"]) if action == "transition" else None
        rows.append((seq, start + timedelta(minutes=seq), model, action, version, f"r{seq}", stage, None, None, draw.choice([True, False, None]), None))
    models = {}
    for seq, time, model, action, version, run, stage, _, _, archive, _ in rows:
        state = models.setdefault(model, {"next": 1})
        if action == "register":
            state[state["next"]] = [run, "None", time]
            state["next"] += 1
        elif action == "delete":
            if version is None:
                del models[model]
            elif version < state["next"]:
                state.pop(version, None)
        elif version in state:
            if archive and stage in ("Staging", "Production"):
                for other, entry in state.items():
                    if other not in ("next", version) and entry[1] == stage:
                        entry[1:] = ["Archived", time]
            if state[version][1] != stage:
                state[version][1:] = [stage, time]
    want = {(m, v, *entry) for m, state in models.items() for v, entry in state.items() if v != "next"}
    found = version_stages(spark.createDataFrame(rows, SCHEMAS["model_events"])).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
