"""Builders for small test models and tables. All data is synthetic, including the deliberately malformed rows."""

import json
import math
import struct
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from boostframe.ensemble import BINARY, Ensemble, Header, Node, Tree
from boostframe.sources.tables import SCHEMAS, create_small_dataframe, table_path

NAN, INF = math.nan, math.inf


def make_stump(round_no, feature_no, threshold, missing_left, value):
    root = Node(feature_no, threshold, missing_left, 1, 2, gain=1.0, cover=4.0)
    return Tree(
        round_no,
        0,
        {
            0: root,
            1: Node(leaf_value=-value, cover=1.0),
            2: Node(leaf_value=value, cover=3.0),
        },
    )


TWO_STUMPS = Ensemble(
    Header(BINARY, 2),
    (make_stump(1, 0, 1.0, True, 0.4), make_stump(2, 1, 0.5, False, 0.1)),
)


def random_ensemble(seed, ensemble_metadata, num_rounds, max_depth, split_chance=0.85):
    """Build random unbalanced trees. Thresholds are multiples of 0.1, so `random_vectors` often hits one exactly."""
    rng = np.random.default_rng(seed)

    def grow_tree(nodes, remaining_depth):
        node_no, cover = len(nodes), rng.uniform(1, 9)
        nodes[node_no] = Node(leaf_value=rng.normal() / 4, cover=cover)
        if remaining_depth and rng.random() < split_chance:
            split = (
                int(rng.integers(ensemble_metadata.num_features)),
                int(rng.integers(-10, 11)) / 10,
                rng.random() < 0.5,
            )
            nodes[node_no] = Node(
                *split,
                grow_tree(nodes, remaining_depth - 1),
                grow_tree(nodes, remaining_depth - 1),
                gain=1.0,
                cover=cover,
            )
        return node_no

    trees = [
        Tree(round_no, class_no, {})
        for round_no in range(1, num_rounds + 1)
        for class_no in range(ensemble_metadata.num_margins)
    ]
    for tree in trees:
        grow_tree(tree.nodes, max_depth)
    return Ensemble(ensemble_metadata, tuple(trees))


def random_vectors(seed, count, width):
    values = [*(np.arange(-11, 12) / 10), NAN, NAN, INF, -INF]
    return np.random.default_rng(seed).choice(values, (count, width))


def make_training_data(num_classes, rows=400, width=3, seed=0):
    """Generate labels and features in multiples of 1/16, with missing values, a constant column and duplicate rows."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(rows, width)) * 16) / 16
    signal = x[:, 0] + x[:, 0] * x[:, 1] + rng.normal(size=rows) / 2
    y = (
        signal
        if num_classes is None
        else np.digitize(
            signal, np.quantile(signal, np.arange(1, num_classes) / num_classes)
        )
    )
    x[(rng.random(rows) < 0.3) & (signal > 0), 1], x[:, -1] = NAN, 1.0
    x[: rows // 4], y[: rows // 4] = x[0], y[0]
    return x, y.astype(float)


def examples(spark, x, y):
    return create_small_dataframe(
        spark,
        zip(range(len(y)), x.tolist(), y.tolist()),
        "id bigint, features array<double>, label double",
    )


def payload(*strings, thresholds=None, count=None):
    encoded = b"".join(
        struct.pack(">H", len(text.encode())) + text.encode() for text in strings
    )
    if thresholds is None and count is None:
        return encoded
    values = thresholds or []
    return encoded + struct.pack(
        f">i{len(values)}d", len(values) if count is None else count, *values
    )


def metadata(stage_class="example.ml.IndexerModel", **params):
    return json.dumps({"class": stage_class, "paramMap": params})


def _make_dense_vector(*values):
    return {"width": len(values), "indices": None, "vals": values}


def _make_edge_case_rows(flower_main_id):
    noon = datetime(2025, 3, 25, 12)
    midnight = datetime(2025, 4, 1)
    flower_lines = [
        *("\t", " \t\x01 ", '1,2,3,"4,x', '"1"2,a"b,"",""""," '),
        *(
            "",
            "   ",
            ",,,,",
            ",,,,,",
            "1,2,3,4",
            "1,2,3,4,x,",
            "#1,2,3,4,x",
            '"1","2",3,4,"a ""b"", c"',
            '1,2,3,4,""',
        ),
        *(
            " 1 ,+2.,-.5,4E-1, x ",
            "1d,0x1p3,inf,Infinity,x",
            "nan,NaN, NaN ,1e999,x",
            " ,2,3,4,x",
            "١,2,3,4,back\\slash",
        ),
    ]
    passenger_lines = [
        *(
            "7",
            "\t\t",
            "x,1,1,n,male,1,0,0,007,1,C,VK",
            ' 8 ,1.0,2.5,"A, ""B""",male, 3 ,x,,007,1e2,, ',
            "9,0,1,n,,,,,,,,,extra",
        ),
        *(
            "9007199254740993,1,1,n,male,NaN,0,0,T,1,C,VK",
            "99999999999999999999,1,1,n,male,1,0,0,T,1,C,VK",
        ),
    ]
    classifier_fields = ("_cls_", "größen", "", "verdict", "margins")
    classifier_class = "example.ml.BoostedClassificationModel"
    stages = [
        (
            1,
            "00_indexer_a",
            metadata(inputCol="Sex", outputCol="fare"),
            ["x"],
            None,
            None,
        ),
        (
            1,
            "1_assembler_b",
            metadata(
                "example.ml.Assembler", inputCols=["q", "q", None, "v"], outputCol="v"
            ),
            None,
            None,
            None,
        ),
        (2, "0_indexer_a", metadata() + " trailing", None, None, None),
        (
            3,
            "0_BoostedClassificationModel_a",
            metadata(classifier_class, eta="1", subsample=0),
            None,
            payload(*classifier_fields, count=-2),
            1,
        ),
        (
            4,
            "0_BoostedClassificationModel_a",
            "{'eta': 1}",
            None,
            payload(*classifier_fields, count=2**31 - 1),
            None,
        ),
        (
            5,
            "0_BoostedClassificationModel_a",
            "[]",
            None,
            payload(*classifier_fields, thresholds=[]) + b"trees",
            flower_main_id,
        ),
        (
            6,
            "0_BoostedClassificationModel_a",
            "",
            None,
            payload(*classifier_fields, thresholds=[-INF, NAN, 5e-324, -1.5, 1e308]),
            1,
        ),
        (
            7,
            "0_BoostedRegressionModel_a",
            metadata(classifier_class, booster=1, max_depth="NaN", eta=[1]),
            None,
            b"\x00",
            None,
        ),
        (8, "0_indexer_a", metadata(), None, None, None),
        (8, "0_indexer_a", metadata(), None, None, None),
        (9, "0__a", None, None, None, None),
        (
            10,
            "x_BoostedRegressionModel_a",
            None,
            None,
            payload("_reg_", "f", "l", "p"),
            None,
        ),
        (11, "0_scaler_a", metadata("example.ml.Scaler"), None, None, None),
        (
            13,
            "0_indexer_a",
            metadata(inputCol="sex", outputCol="index", handleInvalid="keep"),
            None,
            None,
            None,
        ),
    ]
    labeller_metadata = metadata(
        "example.ml.IndexToString",
        inputCol="absent",
        outputCol="text",
        labels=["a", "a"],
    ).encode()
    files = {
        "bare/notes.txt": b"",
        "_hidden one/stages/_temporary/_SUCCESS": b"",
        "only markers/stages/0_assembler_a/metadata/_SUCCESS": b"",
        "only markers/metadata/part-00000.bak": metadata(
            stageUids=["assembler_a"]
        ).encode(),
        "not text/stages/0_labeller_a/metadata/part-00000": labeller_metadata.replace(
            b"text", b"\xff"
        ),
        "no object/stages/0_labeller_a/metadata/part-00000": b"["
        + labeller_metadata
        + b"]",
        "trailing/stages/0_labeller_a/metadata/part-00000": labeller_metadata
        + b',"z":1',
        "padded/stages/00_labeller_a/metadata/part-00000": b" \n"
        + labeller_metadata
        + b"\r\n",
        "padded/metadata/part-00000": metadata(
            stageUids=["labeller_a", "gone_b", "labeller_a"]
        ).encode(),
        "gap/stages/1_labeller_a/metadata/part-00000": labeller_metadata,
        "other kind/stages/0_Labeller_a/metadata/part-00000": labeller_metadata,
        "cut name/stages/0_BoostedRegressionModel_a/data.json": payload(
            "_reg_", "f", "l", "p", "flower_main"
        )[:-1],
        "no trees/stages/0_BoostedRegressionModel_a/data.json": payload(
            "_reg_", "f", "l", "p", "Flower_main"
        ),
        "sole/stages/0_BoostedClassificationModel_a/data.json": payload(
            *classifier_fields, count=-1
        )
        + payload("flower_pair"),
    }
    return {
        "saved_files": [(i, *file) for i, file in enumerate(files.items())],
        "flower_lines": [(i, "odd.csv", line) for i, line in enumerate(flower_lines)],
        "passenger_lines": [
            (i, "odd.csv", line) for i, line in enumerate(passenger_lines)
        ]
        + [(99, "blank.csv", " ")],
        "flowers": [
            (1, *[None] * 7),
            (2, 1, midnight, NAN, NAN, NAN, NAN, ""),
            (3, 1, midnight, INF, -INF, 0.0, -1.0, "Orvella-dusca"),
            (4, 1, noon, -1.0, -1.0, -1.0, -1.0, "Orvella-dusca "),
        ],
        "passengers": [
            (1, *[None] * 11),
            (2, NAN, 7, "", "", NAN, 0, 0, "", NAN, "", ""),
            (3, 1.0, 9, "n", "\U0001f600", INF, 0, 0, "\uffff", 5.0, "é", "e\u0301"),
            *[(4, 0.0, 3, "copy", "male", 30.0, 0, 0, "\U0001f600", 0.0, "c", "VK")]
            * 400,
        ],
        "feature_bags": [
            (1, None, None, None, None),
            (2, 1, flower_main_id, noon, []),
            (
                3,
                1,
                flower_main_id,
                noon,
                [
                    None,
                    _make_dense_vector(1.0),
                    {"width": 4, "indices": [], "vals": []},
                    _make_dense_vector(),
                    None,
                ],
            ),
            *[(4, 1, 1, noon, [_make_dense_vector(NAN, 0.0, -1.0, INF)] * 2)] * 100,
        ],
        "score_log": [
            (1, *[None] * 6),
            (2, 1, "", noon, [], [0.5], 1.0),
            (3, 1, "", noon, [None], [0.5, None], 1.0),
            (4, 1, "", noon, [NAN], [1.0, 0.0], 1.0),
            (5, 1, "", noon, [1.0], [0.0, 1.0], 0.0),
            (6, 1, "", midnight, [1.0], [0.0, 1.5], 0.0),
            *[(7, 4, "negatives only", noon, [1.0], [0.7, 0.3], 0.0)] * 200,
        ],
        "saved_chains": [
            (i, f"odd_{i}", metadata(stageUids=["indexer_a", None, "indexer_a"]))
            for i in range(1, 14)
        ],
        "saved_stages": [(i, *stage) for i, stage in enumerate(stages)],
    }


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables and append the edge-case rows. Each copy is a directory of part files, as on a cluster."""
    ensembles = pq.read_table(table_path(source_dir, "ensembles")).to_pylist()
    edge_cases = _make_edge_case_rows(
        next(
            row["ensemble_id"]
            for row in ensembles
            if row["ensemble_name"] == "flower_main"
        )
    )
    for name in SCHEMAS:
        table, table_dir = pq.read_table(table_path(source_dir, name)), Path(
            table_path(target_dir, name)
        )
        table_dir.mkdir()
        pq.write_table(table, table_dir / "part-0.parquet")
        if name in edge_cases:
            rows = [
                dict(zip(table.column_names, row, strict=True))
                for row in edge_cases[name]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema), table_dir / "part-1.parquet"
            )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
