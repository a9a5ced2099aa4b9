"""Synthetic input tables covering edge cases: ties, duplicates, missing values and malformed records."""

import json
import math
import random

from tests.support import at

LISTED_LABELS = [
    "arch",
    "Arch",
    "arch ",
    "NA",
    "bow, low",
    'the "T"',
    "é",
    "e\u0301",
    "007",
    "a.b`c",
    "50%=x",
    "ｚ",
    "𝓩",
]
LABELS = [*LISTED_LABELS, "stray", "TOTAL", "random", "[x]{y}\\"]
PROBABILITIES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.5,
    0.15,
    0.35,
    0.95,
    1e-300,
    1 - 1e-16,
    None,
    math.nan,
    -0.1,
    87.0,
    math.inf,
]


def _make_image_files(rng: random.Random) -> list[tuple]:
    names = [
        "a.jpg",
        "B.JPEG",
        "_c.Png",
        ".bmp",
        ".d.png",
        'e, "f".jpg',
        " 5%+g .png",
        "h\n.png",
        "#i\r\n\\.jpg",
    ]
    names += [
        "j.png ",
        "k.png\n",
        "ljpg",
        "m.GÍF",
        "n.",
        "o.jpg.tmp",
        "deep/p.png",
        "dot.d/q",
        "",
    ]
    contents = [
        None,
        b"",
        b"BM placeholder",
        b"BM placeholder",
        b"\x89PNG twin",
        b"\xff\xd8 twin",
        b"<html>",
    ]
    paths = [f"{rng.choice(LABELS)}/{rng.choice(names)}" for _ in range(250)]
    paths += [f"arch/{i}.png" for i in range(140)]
    paths += [
        "root.png",
        "/lead.png",
        "arch//gap.png",
        "",
        "hollow/notes.txt",
        "single/only.bmp",
    ]
    ids = [*range(300), *(rng.randrange(-(2**62), 2**62) for _ in paths[300:])]
    rng.shuffle(ids)
    return [
        (
            file_id,
            path,
            at(rng.randrange(5) * 9000),
            rng.choice([rng.choice(contents), b"BM" + rng.randbytes(4)]),
        )
        for file_id, path in zip(ids, paths)
    ]


def _make_vector(rng: random.Random) -> list[float]:
    return [rng.uniform(-1, 1) for _ in range(24)]


def _make_image_features(rng: random.Random) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [0.5] * 23,
        [0.5] * 25,
        *([0.5] * 23 + [value] for value in (None, math.nan, -math.inf)),
    ]
    vectors = [
        *invalid_vectors,
        [0.0] * 24,
        [900.0] * 24,
        *(_make_vector(rng) for _ in range(150)),
    ]
    rows = [
        (file_id, rng.choice(LABELS), vector) for file_id, vector in enumerate(vectors)
    ]
    return rows + rows[:20]


def _make_exported_models(rng: random.Random) -> list[tuple]:
    shared_weights = _make_vector(rng)
    rows = [
        (model, tag, rng.random(), _make_vector(rng))
        for model in ("compact-a", "compact-b")
        for tag in LABELS[:7]
    ]
    rows += [
        ("compact-b", "𝓩", 2.0, shared_weights),
        ("compact-b", "ｚ", 2.0, shared_weights),
        ("compact-b", "007", math.nan, shared_weights),
    ]
    return rows + [
        ("compact-a", "007", 9.0, shared_weights[:5]),
        ("ruined", "arch", 0.0, [*shared_weights[1:], math.inf]),
    ]


def _make_score_responses(rng: random.Random) -> list[tuple]:
    def make_predictions() -> list[tuple] | None:
        entries = [
            (
                rng.choice([*LABELS, "foreign", "", None]),
                rng.choice([rng.choice(PROBABILITIES), rng.random()]),
            )
            for _ in range(rng.randrange(12))
        ]
        return entries if rng.random() > 0.03 else None

    errors = [
        "Timeout: 30 s",
        " Timeout :x",
        "timeout",
        "",
        " : ",
        "Trace\nline: 2",
        "\tTab: y",
        *[None] * 50,
    ]
    rows = []
    for response_id in rng.sample(range(10_000), 700):
        created = rng.choice([0, 30, 60, 60.001, 119, 120, 180, 45_000])
        received = created + rng.choice([0, 60, 60.001, 4000])
        model = rng.choice(["v1", "v1", "v2", "v2", "v3/é *"])
        label = rng.choice(LABELS)
        file_id = rng.randrange(240, 330)
        error = rng.choice(errors)
        rows.append(
            (
                response_id,
                model,
                file_id,
                label,
                at(created),
                at(received),
                error,
                make_predictions(),
            )
        )
    for i, model in enumerate(["v1", "v2", "dead"]):
        rows.append((10_001 + i, model, 1, "all failed", at(0), at(0), "Down", None))
    for file_id in range(240, 300):
        rows.append(
            (
                20_000 + file_id,
                "one class",
                file_id,
                "arch",
                at(0),
                at(0),
                None,
                [("arch", 0.5)],
            )
        )
    return rows + rng.sample(rows, 60)


def _make_saved_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for run, labels in {
        "quick": LABELS[1:],
        "advanced": LABELS[:-1],
        "réplica/2": LABELS[:4],
        "": LABELS[:2],
    }.items():
        for _ in range(400):
            label = rng.choice(labels)
            predicted = (
                rng.choice([*LABELS, "foreign", "", None])
                if rng.random() < 0.15
                else label
            )
            confidence = rng.choice([rng.choice(PROBABILITIES), round(rng.random(), 1)])
            rows.append(
                (
                    rng.randrange(330),
                    run,
                    label,
                    predicted,
                    confidence,
                    at(rng.randrange(-2, 100) * 719.5),
                )
            )
    rows += [
        (1, "closed", label, predicted, None, at(0))
        for label, predicted in [("a", "a"), *[("a", "b")] * 7, ("b", "b")]
    ]
    rows += [(2, "silent", "lonely", None, 0.3, at(0))]
    return rows + rng.sample(rows, 80)


def _make_upload_results(rng: random.Random) -> list[tuple]:
    statuses = ["OK", "OK", "OKDuplicate", "ok", "OK ", "ErrorStorage", "failed", None]
    rows = [
        (
            result_id,
            rng.choice(["main", "main", "Main"]),
            rng.randrange(6),
            rng.choice(LABELS[:5]),
        )
        + (rng.randrange(120), rng.choice(statuses), at(rng.randrange(4)))
        for result_id in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _make_prediction_csv_files(rng: random.Random) -> list[tuple]:
    header = 'image,true_label,predicted_label,confidence,prob_NA,"prob_bow, low"'
    numbers = ["1", "0.", ".5", "+.5", "5E-1", "-0", '"0.5"']
    numbers += [
        "1.01",
        "-1e-9",
        "1e999",
        "NaN",
        "0.5d",
        " 0.5",
        "0x1p-1",
        "1e",
        "",
        '"0,5"',
    ]
    records = [
        "a.png,NA,NA,0.9,0.9,0.1",
        "a.png,NA,NA,0.9,0.9,0.1",
        '"b, ""c"".png","bow, low",NA,0.6,0.6,0.4',
        ', x ,"x",1,0,0',
        'd"e.png,NA,NA,1,1,0',
        '"f.png"x,NA,NA,1,1,0',
        'g.png,"bow, lo',
        "h.png,NA,NA,1,1,0,0",
        "i.png,,NA,x,1,0",
        'j.png,NA,"",1,1,0',
        " ",
        *(f"k.png,NA,arch,{number},1,0" for number in numbers),
        *(f"k.png,NA,arch,1,1,{number}" for number in numbers),
    ]
    label_pairs = [f"{rng.choice('abcde')},{rng.choice('abcdé')}" for _ in range(60)]
    bodies = [
        ("mixed", "\n".join([header, *records])),
        ("mixed", "\r\n\r\n".join(["", header, *records, ""])),
        (
            "mixed",
            "prob_b,confidence,predicted_label,note,true_label\n0.25,0.75,a,,b\n",
        ),
        ("labels only", "\n".join(["true_label,predicted_label", *label_pairs])),
        ("flawless", "true_label,predicted_label,confidence\na,a,1"),
        ("unusable", 'image,"true_label\na,b\n'),
        ("unusable", "image,confidence\na,1\n"),
        *(("unusable", body) for body in (None, "", "\n\n", header)),
    ]
    return [(csv_id, run, at(0), body) for csv_id, (run, body) in enumerate(bodies)]


def _make_eval_summaries(rng: random.Random) -> list[tuple]:
    def make_summary() -> str:
        f1_values = [0.25, 0.5, 0.75, 1, math.nan, "0.5", None]
        per_class = {
            label: {"precision": 0.5, "recall": 1, "f1": rng.choice(f1_values)}
            for label in rng.sample(LABELS, 9)
        }
        document = {"accuracy": rng.random(), "per_class": per_class}
        return json.dumps(document, indent=2, ensure_ascii=rng.random() < 0.5)

    one_class = '"per_class": {"arch": {"f1": 0.5}}'
    valid = [
        '{"accuracy": NaN, "macro_auc": NaN, "per_class": {"only": {"auc": NaN, "support": 3}}}',
        '{"accuracy": "x", "accuracy": 1, "per_class": {"a": {"f1": 0}, "a": {"f1": 0.1, "f1": 0.2}}}',
        '{"accuracy": 0, "macro_auc": "NaN", "per_class": {"a": 1, "b": null, "": []}}',
        '{"accuracy": 0, "per_class": {"c": {"f1": true, "support": 2.5}}}',
    ]
    invalid = [
        None,
        "",
        "[]",
        "3",
        make_summary()[:-2],
        make_summary() + "x",
        make_summary() + make_summary(),
        f"{{{one_class}}}",
    ]
    invalid += [
        f'{{"accuracy": {value}, {one_class}}}'
        for value in ('"0.5"', '"NaN"', "true", "null")
    ]
    invalid += [
        f'{{"accuracy": 1, "per_class": {value}}}'
        for value in ("{}", "[1]", "null", "{'a': {}}")
    ]
    rows = [
        (rng.choice(["baseline", "nightly"]), at(rng.randrange(4)), make_summary())
        for _ in range(24)
    ]
    rows += [("nightly", at(2), body) for body in valid] + [
        ("baseline", at(9), body) for body in invalid
    ]
    return [(summary_id, *row) for summary_id, row in enumerate(rows)]


def _make_run_info_files(rng: random.Random) -> list[tuple]:
    templates = [
        "PROJECT_ID={0}\nITERATION_ID={1}\n",
        "PROJECT_ID={0}\r\nITERATION_ID={1}",
        " \x0bPROJECT_ID={0}\t\x0c\nITERATION_ID=old\nNOTE=a=b\n=\nITERATION_ID= {1}==\n",
        "PROJECT_ID={0}\xa0\nITERATION_ID=𝓩é{1}\n",
        "PROJECT_ID={0}\nITERATION_ID={1}\nITERATION_ID=\n",
        "PROJECT_ID={0}\nITERATION_ID={1}\n\n",
        "PROJECT_ID ={0}\nITERATION_ID={1}\n",
        "project_id={0}\nITERATION_ID={1}\n",
        "PROJECT_ID={0}\nITERAT",
        "PROJECT_ID={0}\n",
        "\n",
        "",
    ]
    bodies = [
        None,
        *(
            template.format(f"p{rng.randrange(9)}", rng.randbytes(6).hex())
            for template in templates * 5
        ),
    ]
    return [
        (info_id, at(rng.randrange(3)), body) for info_id, body in enumerate(bodies)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    class_labels = [*LISTED_LABELS, "absent", "hollow", "single"]
    return {
        "class_names": [
            (label, f"Name {i % 9}") for i, label in enumerate(class_labels)
        ],
        "image_files": _make_image_files(rng),
        "image_features": _make_image_features(rng),
        "exported_models": _make_exported_models(rng),
        "score_responses": _make_score_responses(rng),
        "saved_predictions": _make_saved_predictions(rng),
        "upload_results": _make_upload_results(rng),
        "prediction_csv_files": _make_prediction_csv_files(rng),
        "eval_summaries": _make_eval_summaries(rng),
        "run_info_files": _make_run_info_files(rng),
    }
