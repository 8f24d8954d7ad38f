"""Small synthetic test tables with many invalid rows, ties and extreme values.

Batch ids include negative values, have large gaps and are unordered in the files. The first batch
and a middle batch contain no valid rows. The lowest label arrives last, and -0.0 occurs as both a
label and a feature value.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rillet.plans.small import create_arrow_table
from rillet.sources.tables import SCHEMAS
from tests.helpers import INF, NAN

VALID_BATCHES = (-2, 3, 10_000_000_000)
INVALID_BATCHES = (-7, 5)
INVALID_LABELS = (None, NAN, INF, -INF)
WORDS = (
    "tide",
    "Tide",
    "tide ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    "two words",
    "line\nfeed",
    '"q"',
)

LINES = (
    "1,2,3,4,0",
    " 1 ,\t2,3 ,4,1\r",
    "+01,2.50,3e1,4E-1,-0",
    "0,0,0,0,1.0",
    "-0,1,1,1,2.5",
    "1e-400,1,1,1,-3",
    "1\r,2,3,4,1",
    "-1,2,3,4,0",
    "1,2,3,4,0\n",
    "1,2,3,4,0\n5,6,7,8,1",
    "1,2,3,4,0\r5,6,7,8,1",
    "\N{BYTE ORDER MARK}1,2,3,4,0",
    "1.,2,3,4,0",
    "%0A %25 %null",
    "%null",
    ".5,2,3,4,0",
    "1e999,2,3,4,0",
    "1,2,3,4,1e999",
    "9" * 400 + ",2,3,4,0",
    "0" * 20_000 + "7,2,3,4,0",
    "NaN,2,3,4,0",
    "Infinity,2,3,4,0",
    "3d,2,3,4,0",
    "0x10,2,3,4,0",
    "1_0,2,3,4,0",
    "７,2,3,4,0",
    "\x0b1,2,3,4,0",
    '"1",2,3,4,0',
    "1,,3,4,0",
    "1,2,3,4",
    "1,2,3,4,0,",
    "1;2;3;4;0",
    "f1,f2,f3,f4,label",
    "",
    "  ",
    None,
)

TEXT_BY_LANGUAGE = {
    "de": "der Hund und die Katze sehen das Haus über dem Fluß",
    "en": "the dog and the cat go to the top of a hill",
    "es": "el perro y los gatos dicen que mañana llueve",
    "fr": "le chien et les chats mangent des crêpes",
    "EN": "THE DOG",
    "uk": "собака і кіт бачать дім",
}


def write_edge_case_tables(output_dir: Path, *, edit=lambda name, rows: rows) -> str:
    """Write each table as Parquet, applying ``edit`` to its rows first."""
    for name, generate_rows in _TABLE_GENERATORS.items():
        generator = random.Random(name)
        rows = edit(name, list(generate_rows(generator)))
        generator.shuffle(rows)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _invalid_vectors(width: int) -> list:
    invalid_last = [[1.0] * (width - 1) + [value] for value in (None, NAN, INF, -INF)]
    return [
        None,
        [],
        [1.0] * (width - 1),
        [1.0] * (width + 1),
        [None] * width,
        *invalid_last,
    ]


def _random_counts(generator: random.Random, label: float) -> list[float]:
    """Generate random feature counts for a label.

    The last feature is always zero, as is one other feature per class, so some classes get zero
    probability when smoothing is 0.
    """
    values = [float(generator.choice((0, -0.0, 0, 1, 2, 0.5))) for _ in range(15)] + [
        0.0
    ]
    values[int(2 * label) % 15] += generator.choice((2, 3, 900))
    values[int(2 * label + 1) % 15] = 0.0
    return values


def _random_timestamp(generator: random.Random) -> datetime | None:
    near_dst_transition = datetime(2025, 3, 30, 1) + timedelta(
        minutes=generator.randrange(180)
    )
    return generator.choice((None, near_dst_transition, near_dst_transition))


def _labeled_points(generator):
    labels = {
        -2: (0.0, -0.0, 3.0),
        3: (0.0, 2.5, 3.0, 7.0),
        10_000_000_000: (-1.0, 2.5, 7.0),
    }
    for point_id in range(-60, 140):
        feed = generator.choice((None, 1, 1, 1, 2, 3, point_id))
        for batch in generator.sample(VALID_BATCHES, generator.choice((1, 1, 1, 2))):
            label = generator.choice(labels[batch])
            if generator.random() < 0.1:
                features = generator.choice(_invalid_vectors(16))
            else:
                features = _random_counts(generator, label)
            row = (point_id, feed, batch, _random_timestamp(generator), label, features)
            yield from [row] * generator.choice((1, 1, 1, 3))
    for tied_id in (1001, 1002):
        yield tied_id, 4, 3, None, float(tied_id), [0.0] * 16
    invalid = [(label, [1.0] * 16) for label in INVALID_LABELS]
    invalid += [(3.0, vector) for vector in _invalid_vectors(16)]
    invalid += [(None, [3.0]), (3.0, [None, 1.0]), (3.0, [1.0, None]), (3.0, [1.0])]
    for batch in (*INVALID_BATCHES, 3):
        for point_id, (label, features) in enumerate(invalid * 2, 2000):
            yield point_id, 9, batch, (
                None if batch < 0 else _random_timestamp(generator)
            ), label, features
    yield 3000, 1, 3, None, 11.0, [-1.0] + [1.0] * 15


def _probe_points(generator):
    vectors = [
        _random_counts(generator, generator.choice((0, 2.5, 3, 7, -1)))
        for _ in range(60)
    ]
    vectors += [
        [0.0] * 16,
        [1.0] * 16,
        [1e7] * 16,
        [-1.0] + [1.0] * 15,
    ] * 3 + _invalid_vectors(16)
    for probe_id, features in enumerate(vectors, -10):
        batch = generator.choice((-9, -7, -2, 4, 5, 20_000_000_000))
        yield probe_id, generator.choice((None, 1, 2, 4, 9, 777)), batch, features


def _stored_vectors(generator):
    def make_vector(kind, dim, indices, vals):
        return {"kind": kind, "dim": dim, "indices": indices, "vals": vals}

    valid = [
        (None, make_vector(0, 16, [], [])),
        (None, make_vector(1, 3, None, [-0.0] * 16)),
    ]
    valid += [
        (0, make_vector(0, 16, [0, 15], [-2.0, 0.0])),
        (12, make_vector(0, 16, [], [])),
    ]
    for _ in range(20):
        label = generator.choice((0, 3, 12))
        values = _random_counts(generator, label)
        active = [j for j in range(16) if values[j] or generator.random() < 0.2]
        valid.append((label, make_vector(1, None, [5, 1], values)))
        valid.append((label, make_vector(0, 16, active, [values[j] for j in active])))
    invalid = [
        None,
        make_vector(None, 16, [0], [1.0]),
        make_vector(2, 16, [0], [1.0] * 16),
    ]
    invalid += [make_vector(0, dim, [0], [1.0]) for dim in (None, 15, 2_000_000_000)]
    invalid += [
        make_vector(0, 16, indices, vals)
        for indices, vals in _invalid_sparse_vectors(16)
    ]
    invalid += [make_vector(1, 16, None, vector) for vector in _invalid_vectors(16)]
    for vector_id, (label, vector) in enumerate(valid):
        yield vector_id, VALID_BATCHES[vector_id // 2 % 2], label, vector
    for vector_id, vector in enumerate(invalid, 1000):
        yield vector_id, generator.choice((-7, 3)), 3, vector


def _invalid_sparse_vectors(width: int) -> list[tuple]:
    bad_indices = ([1, 1], [2, 1], [-1, 1], [1, width], [None, 1], [1, None], [1], None)
    bad_values = ([1.0, None], [1.0, NAN], [INF, 1.0], None)
    return [(i, [1.0, 1.0]) for i in bad_indices] + [([1, 2], v) for v in bad_values]


def _sparse_points(generator):
    rows = [(None, [], []), (None, [77], [3.0]), (None, [0], [0.0])]
    rows += [(9.0, [], []), (8.0, [4], [0.0])]
    rows += [(label, [1], [1.0]) for label in INVALID_LABELS] + [(1.0, [1], [-1.0])]
    for _ in range(90):
        indices = sorted(
            {0, *generator.sample([*range(30), 262_143], generator.randrange(8))}
        )
        values = [generator.choice((0.0, -0.0, 1.0, 1.0, 2.0, 0.25)) for _ in indices]
        rows.append((generator.choice((None, -0.0, 0.0, 1.0, -2.5)), indices, values))
    rows += [(7.0, [3], [2.0])] * 2
    for sample_id, row in enumerate(rows):
        yield sample_id, generator.choice(VALID_BATCHES), *row
    for sample_id, vector in enumerate(_invalid_sparse_vectors(262_144) * 2, 1000):
        yield sample_id, generator.choice(INVALID_BATCHES), generator.choice(
            (None, 1.0)
        ), *vector


def _unlabeled_points(generator):
    equidistant_points = [[1.0, 0.0, -0.0, 0.0, 0.0]] * 4
    random_points = [
        [generator.randrange(-200, 400) / 64 for _ in range(5)] for _ in range(150)
    ]
    for reading_id, features in enumerate(
        [*equidistant_points, *random_points, [-90.0] * 5], -20
    ):
        batch = (
            -2 if features in equidistant_points else generator.choice(VALID_BATCHES)
        )
        yield reading_id, generator.choice(
            (None, 1, 1, 2, reading_id)
        ), batch, None, features
    for reading_id, features in enumerate(_invalid_vectors(5) * 2, 1000):
        yield reading_id, 9999, generator.choice((*INVALID_BATCHES, 3)), None, features


def _kmeans_starts(generator):
    main = [[0.0] * 5, [2.0, 0.0, 0.0, 0.0, 0.0], [3.0] * 5, [500.0] * 5, [-80.0] * 5]
    fine = [
        [generator.randrange(-8, 16) / 4 for _ in range(5)] for _ in range(30)
    ] + main[:2] * 2
    yield "main", 5, main, [1.0, 0.0, 2.5, 0.0, 1.0]
    yield "fine", len(fine), fine, [float(index % 3) for index in range(len(fine))]
    yield "../odd name: *", 1, main[:1], [-0.0]
    yield "no clusters", 0, [], []
    yield "few weights", 2, main[:2], [1.0]
    yield "few centers", 3, main[:2], [1.0, 1.0]
    for i, weight in enumerate((None, NAN, INF, -1.0)):
        yield f"weight {i}", 1, [None], [weight]
    for i, center in enumerate(_invalid_vectors(5)):
        yield f"center {i}", 2, [main[0], center], [1.0, 1.0]


def _point_lines(generator):
    file_names = ("a.txt", "_hidden", "", "../up/and out*[1].txt", "für", "long" * 99)
    for line_id, line in enumerate(LINES * 2):
        yield line_id, generator.choice(file_names), line
    yield 1000, "only a byte order mark", "\N{BYTE ORDER MARK}1,2,3,4,0"


def _labeled_words(generator):
    for message_id in range(300):
        batch = generator.choice((*VALID_BATCHES, -7))
        label = generator.choice(
            INVALID_LABELS if batch == -7 else (0.0, -0.0, 1.0, 2.5, None)
        )
        word = generator.choice((*WORDS, None, "x" * 5000, f"rare {message_id}"))
        yield from [(message_id, batch, label, word)] * generator.choice((1, 1, 2))
    yield 1000, 5, 4.0, "not in the vocabulary"


def _vocabulary(generator):
    return [
        (word, index) for index, word in enumerate((*WORDS[:2], *WORDS[3:5], "unused"))
    ]


def _class_deltas(generator):
    deltas = [
        (label, 2**33, _random_counts(generator, label))
        for label in (-0.0, 0.0, 3.0, 3.0, 30.0)
    ]
    deltas += [(40.0, 1, [0.0] * 16)] * 2
    deltas += [(label, 1, [1.0] * 16) for label in INVALID_LABELS]
    deltas += [(3.0, n_rows, [1.0] * 16) for n_rows in (None, 0, -1)]
    deltas += [(50.0, 1, sums) for sums in (*_invalid_vectors(16), [-1.0] * 16)]
    for delta_id, delta in enumerate(deltas):
        yield from [(delta_id, "trainer", *delta)] * generator.choice((1, 3))


def _class_thresholds(generator):
    yield from (
        ("even", label, 0.5) for label in (-1.0, 0.0, 2.5, 3.0, 7.0, 1001.0, 1002.0)
    )
    yield from (("zeros", label, 0.0) for label in (3.0, 7.0, -5.0))
    yield from (
        ("odd", *pair) for pair in ((-0.0, 0.001), (2.5, NAN), (3.0, INF), (7.0, -1.0))
    )
    yield "strangers", 99.0, 0.1


def _documents(generator):
    for doc_id in range(-30, 90):
        lang = generator.choice((*TEXT_BY_LANGUAGE, "de", "en", "es", "fr"))
        words = generator.choices(
            TEXT_BY_LANGUAGE[lang].split(), k=generator.choice((0, 1, 12, 40))
        )
        yield doc_id, generator.choice(" _\n7").join(words), lang
    edge_cases = ("", None, "İthe DİE Kthe thé éthe", "qqq zzz")
    for doc_id, text in enumerate(edge_cases * 5, 1000):
        yield doc_id, text, "de"
    yield from ((doc_id, "the the", None) for doc_id in (2000, 2001))
    yield 3000, "held out only", "xx"


def _embeddings(generator):
    centers = [[generator.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    vectors = [
        [x + generator.gauss(0, 0.3) for x in generator.choice(centers)]
        for _ in range(80)
    ]
    for vec_id, vector in enumerate([*_invalid_vectors(64), vectors[0], *vectors], -12):
        yield vec_id, vector, generator.choice((None, -1, 0, 5))


def _events(generator):
    types = (
        *WORDS,
        None,
        "Click",
        *("click", "error", "purchase", "signup", "view") * 4,
    )
    epoch = datetime(1970, 1, 1)
    times = (
        None,
        *(epoch + timedelta(seconds=offset) for offset in (-1, 0, 86_399, 86_400, 9e8)),
    )
    for _ in range(200):
        user = generator.choice((None, -1, *range(25)))
        yield generator.randrange(20), generator.choice(types), user, generator.choice(
            times
        )


def _lineitem(generator):
    values = (1.5, 0.0, -0.0, -2.0, 7.0, 7.0, 7.0, None, NAN, INF)
    for _ in range(80):
        amounts = [generator.choice(values) for _ in range(3)]
        row = (
            1,
            generator.choice((1, 2, None)),
            *amounts,
            generator.choice(("A", None)),
        )
        yield from [row] * generator.choice((1, 2))


_TABLE_GENERATORS = {
    "labeled_points": _labeled_points,
    "probe_points": _probe_points,
    "stored_vectors": _stored_vectors,
    "sparse_points": _sparse_points,
    "unlabeled_points": _unlabeled_points,
    "kmeans_starts": _kmeans_starts,
    "point_lines": _point_lines,
    "labeled_words": _labeled_words,
    "vocabulary": _vocabulary,
    "class_deltas": _class_deltas,
    "class_thresholds": _class_thresholds,
    "documents": _documents,
    "embeddings": _embeddings,
    "events": _events,
    "lineitem": _lineitem,
}
