"""Generate small versions of the service's tables with many edge-case rows.

All of the data, including the malformed lines, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from earshot.sources.ratings_file import HEADER
from earshot.sources.schemas import TABLE_SCHEMAS

USERS = [-7, *range(30), 2**40, 2**63 - 1]
TRACKS = [-(2**35), *range(58), 2**33]
EDGE_CASE_NAMES = [
    "Run",
    "Zoë",
    "Yes, No",
    'The "B" Side',
    " padded ",
    "back\\slash",
    "東 京",
    "東京",
    "NA",
    "Na",
    "",
    None,
    "🎵 Song",
    "x" * 1500,
]
INVALID_TIMESTAMPS = [
    "2024-02-30T10:00:00Z",
    "2024-03-09",
    "2024-03-09T17:05:00",
    " 2024-03-09T17:05:00Z",
    "NA",
]
GENRES = ["Rock", "ROCK ", " rock", "Pop", "Variété", "VARIÉTÉ", "Jazz", "", "  ", None]
JULY_START = datetime(2024, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def build_tables(seed=0):
    rng = random.Random(seed)
    plays = _generate_plays(rng)
    ratings = _ratings(rng)
    return {
        "plays": plays,
        "play_log_lines": _generate_log_lines(rng, plays),
        "ratings": ratings,
        "rating_lines": _generate_rating_lines(rng, ratings),
        "rating_updates": _inject_duplicates(rng, _generate_updates(rng)),
        "rec_requests": _inject_duplicates(rng, _generate_requests(rng)),
        "track_genres": [
            (rng.choice([*TRACKS, 99, None]), rng.choice(GENRES)) for _ in range(120)
        ],
        "user_factors": _factors(rng, [*USERS[:-4], USERS[-1], 777]),
        "track_factors": _factors(rng, [*TRACKS[:-6], TRACKS[-1], 888]),
    }


def write(tables, output_dir):
    """Write every table as Parquet, leaving those missing from ``tables`` empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _inject_nulls(rng, row, share=0.02):
    return tuple(None if rng.random() < share else value for value in row)


def _inject_duplicates(rng, records):
    records = records + rng.sample(records, len(records) // 5)
    rng.shuffle(records)
    return records


def _generate_plays(rng):
    # The last two keys sort differently by code point than by UTF-16 code unit.
    users = [*(f"u{i}" for i in range(10)), "U1", "u1 ", "", "～", "\U0001f3b5"]
    timestamps = [
        datetime(2024, 5, 31, 23, 59, 59),
        datetime(2024, 6, 1),
        datetime(2023, 12, 31),
    ]
    timestamps += [datetime(2024, 5, 1) + timedelta(hours=17 * i) for i in range(55)]
    plays = []
    for _ in range(1500):
        track = rng.randrange(50) if rng.random() < 0.67 else 0
        artist, title = (
            rng.choice(EDGE_CASE_NAMES) if rng.random() < 0.1 else f"N{track}"
            for _ in "at"
        )
        play = (
            rng.choice(users),
            rng.choice(timestamps),
            f"a{track // 2}",
            artist,
            f"t{track}",
            title,
        )
        plays.append(_inject_nulls(rng, play))
    return _inject_duplicates(rng, plays)


def _generate_log_lines(rng, plays):
    lines = ["", "\t\t\t\t\t", "a\tb", "a\tb\tc\td\te\tf\tg"]
    lines += ['"\t"\t"\t"\t"\t"', "u\t\t\tA\rB\tt\tC", "u\t\t\tA\tt\tNA\r"]
    for user, timestamp, *rest in plays:
        timestamp_str = (
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
            if timestamp
            else rng.choice(INVALID_TIMESTAMPS)
        )
        lines.append("\t".join(value or "" for value in (user, timestamp_str, *rest)))
    rng.shuffle(lines)
    return [(3 * i, f"log-{i // 700}.tsv", line) for i, line in enumerate(lines)]


def _ratings(rng):
    cells = []
    for user in USERS:
        n_tracks = {0: len(TRACKS), 1: 1, 2: 9, 3: 10}.get(user, rng.randint(15, 45))
        for track in dict.fromkeys([0, *rng.sample(TRACKS, n_tracks)][: n_tracks + 1]):
            rating_choices = [0] if user == 4 else [1, 1, 1, 1, 2, 2, 3, 4, 5, 5, 0, 10]
            cells += [
                (user, track, rng.choice(rating_choices))
                for _ in range(rng.choice([1, 1, 1, 2]))
            ]
    rng.shuffle(cells)
    songs = [*EDGE_CASE_NAMES, "two\nlines", "cr\r\nlf"]
    counts = [0, 1, 2, 3, 6, 11, None]
    ratings = [
        (2 * i, rng.choice(songs), rng.choice(counts), *_inject_nulls(rng, cell))
        for i, cell in enumerate(cells)
    ]
    rng.shuffle(ratings)
    return ratings


def _generate_rating_lines(rng, ratings):
    lines = [
        HEADER,
        HEADER,
        "",
        '1,"open,2,3,4,5',
        "1,a,b,2,3,4,5",
        "1,a,2,3,4,3.0",
        "1,a,2,3,4",
        "x,a,?, +5 , 06 , -1 ",
        '1,"",2,"7","8","2"',
        "1,a,2,3,4,2147483648",
        "1,a,2,3,4,\t1",
        "1,a,2,9223372036854775808,4,1",
        "1,a,2,3,4,٣",
        '1,"a"b,2,3,4,5',
    ]
    for row in ratings:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        lines += buffer.getvalue().splitlines()
    rng.shuffle(lines)
    numbered_lines = [(5 * i, line) for i, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    return numbered_lines


def _random_july_timestamp(rng):
    return JULY_START + timedelta(days=rng.randrange(20), seconds=rng.choice([0, 0, 1]))


def _generate_updates(rng):
    cells = [
        (
            rng.choice([*USERS[:12], 2**50]),
            rng.choice([*TRACKS, 2**51]),
            rng.randint(0, 5),
        )
        for _ in range(500)
    ]
    return [
        (i, _random_july_timestamp(rng), *_inject_nulls(rng, cell))
        for i, cell in enumerate(cells)
    ]


def _generate_requests(rng):
    return [
        (i, _random_july_timestamp(rng), rng.choice([*USERS[:20], 777, 555, None]))
        for i in range(60)
    ]


def _factors(rng, ids):
    vectors = [[round(rng.gauss(0, 0.5), 2) for _ in range(15)] for _ in ids]
    vectors[1:10] = [
        None,
        [0.0] * 15,
        [1.0] * 10,
        [1.0] * 16,
        [*vectors[0][1:], None],
        [*vectors[0][1:], float("nan")],
        [*vectors[0][1:], float("-inf")],
        [40 * value for value in vectors[11]],
        vectors[12],
    ]
    return list(zip(ids, vectors))
