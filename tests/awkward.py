"""Small random tables with many edge-case values, orphaned or duplicate references and conflicts.

All names, addresses and numbers are synthetic. Values are drawn from small pools so that
nearly every row collides with another.
"""

from random import Random

from rolodisc.schema import CATALOG
from tests.support import timestamp_at, make_feed_line, make_request

LARGE_ID = 2**63 - 10_000
TEXTS = [
    *[
        "",
        " ",
        "NULL",
        "my",
        "My way",
        "Enemy",
        "Мой",
        "МОЙКА",
        " мой",
        "не мой_дом",
        "мой",
    ],
    *[
        "a,b",
        'say "hi"',
        "back\\slash",
        "tab\there",
        "two\nlines",
        "cr\r\nlf",
        "50%",
        "a_c",
        "a|b",
    ],
    *["Echo", "echo ", "ECHO  echo", "Echo echo", "no break", "🎵 my 🎵", "é"],
]
ARTIST_NAMES = [
    *[
        "Зорвелла",
        "ЗОРВЕЛЛА",
        " Зорвелла",
        "Зорвела",
        "Зорвеллы",
        "Marlow",
        "marlow ",
        "Marlo",
    ],
    *[
        "Harlow",
        "Malrow",
        "Mar🎵ow",
        "The  Lamps",
        "the lamps",
        "A-B",
        "A\tB",
        "",
        "  ",
        "x" * 100,
    ],
]
EMAILS = [
    None,
    "",
    " ",
    "A@x.test",
    " a@x.test",
    *(f"{user}@x.test" for user in "abcdefghijklmn"),
]
PHONE_NUMBERS = [
    "",
    " ",
    "n/a",
    "0000000",
    "+1 555 0101",
    "15550101",
    "555-0102",
    "5550103",
    "7" * 20,
]
SEARCH_TERMS = [
    "",
    "a",
    "A@",
    "%",
    "_",
    "__%_",
    "\\",
    "\\%",
    "a\\_c",
    "e\\cho",
    "ОЙ",
    "m%y",
    "555",
    "🎵",
]
DURATIONS = [None, -1, 0, 1, 40, 208, 209, 210, 211, 212, 215, 300, 5000, 2**31 - 1]
YEARS = [0, 202, 2017, 2018, 2019, 2020, 2020, 2021, 20200, 2**31 - 1, -(2**31)]


def tables(seed):
    """Return rows for every table and log."""
    rng = Random(seed)
    ids = {
        "artist_id": _ids(30),
        "genre_id": _ids(8),
        "album_id": _ids(24),
        "track_id": _ids(150),
        "compilation_id": _ids(14),
        "client_id": _ids(20),
    }
    return {
        **_generate_catalog(rng, ids),
        **_generate_directory(rng, ids),
        "catalog_feed": _add_duplicates(rng, _generate_feed(rng, ids)),
        "directory_requests": _add_duplicates(rng, _requests(rng, ids)),
    }


def _ids(count):
    return [-LARGE_ID, -7, 0, LARGE_ID, *range(1, count)]


def _sample_subset(rng, values):
    return rng.sample(values, len(values) * 3 // 4)


def _generate_catalog(rng, ids):
    pick = rng.choice

    def generate_id_pairs(left_column, right_ids, count):
        return [(pick(ids[left_column]), pick(right_ids)) for _ in range(count)]

    albums = [
        (key, pick(TEXTS), pick(YEARS)) for key in _sample_subset(rng, ids["album_id"])
    ]
    tracks = [
        (key, pick(TEXTS), pick(DURATIONS), pick(ids["album_id"][: pick([2, 30, 30])]))
        for key in _sample_subset(rng, ids["track_id"])
    ]
    compilation_tracks = generate_id_pairs("compilation_id", ids["track_id"][:9], 200)
    for index, album_id in enumerate([900, 901, 902]):
        albums.append((album_id, "Twice", 2001 - index // 2))
        tracks += [
            (album_id, " Twin" * 2, None, album_id),
            (album_id + 50, "twin  TWIN", 99, album_id),
        ]
    return {
        "artists": list(zip(_sample_subset(rng, ids["artist_id"]), ARTIST_NAMES * 2)),
        "genres": list(zip(_sample_subset(rng, ids["genre_id"]), TEXTS)),
        "artist_genre": generate_id_pairs("artist_id", ids["genre_id"], 50),
        "albums": albums,
        "artist_album": generate_id_pairs("artist_id", ids["album_id"], 65),
        "tracks": tracks,
        "compilations": [
            (key, pick(TEXTS), pick(YEARS))
            for key in _sample_subset(rng, ids["compilation_id"])
        ],
        "compilation_track": compilation_tracks
        + generate_id_pairs("compilation_id", ids["track_id"], 15),
    }


def _generate_directory(rng, ids):
    pick = rng.choice
    return {
        "directory_clients": [
            (key, pick(TEXTS), pick(TEXTS), pick(EMAILS[:16]))
            for key in _sample_subset(rng, ids["client_id"])
        ],
        "phones": [
            (key, pick(ids["client_id"]), pick(PHONE_NUMBERS)) for key in _ids(40)
        ],
    }


def _times(rng):
    sent_at = timestamp_at(30 * rng.randrange(60), seconds=rng.choice([0, 0, 1]))
    delay = rng.choice(
        [
            timestamp_at(0),
            timestamp_at(10),
            timestamp_at(10, microseconds=1),
            timestamp_at(days=3),
        ]
    ) - timestamp_at(0)
    return {
        "sent_at": rng.choice([None, *[sent_at] * 15]),
        "received_at": sent_at + delay,
    }


def _pick_possibly_invalid(rng, values, max_length=None):
    """Pick a random value, occasionally returning a null, overlong, max-length or padded one."""
    edge_cases = (
        [None]
        if max_length is None
        else [None, "x" * (max_length + 1), "y" * max_length, "y" * max_length + "  "]
    )
    return rng.choice(edge_cases if rng.random() < 0.08 else values)


def _generate_feed(rng, ids):
    table_names = [
        *(spec.name for spec in CATALOG),
        "albums",
        "tracks",
        "tracks",
        "Tracks",
    ]
    line_ids = iter(rng.sample(range(-500, 5000), 2000))
    lines = []
    for _ in range(260):
        statement_id = rng.randrange(-20, 200)
        table = rng.choice(table_names)
        operation = rng.choice([*["insert"] * 12, "delete", "update"])
        for _ in range(rng.choice([1, 1, 2, 3])):
            values = {
                column: _pick_possibly_invalid(
                    rng, pool if rng.random() < 0.6 else range(200, 212)
                )
                for column, pool in ids.items()
            }
            values["name"] = _pick_possibly_invalid(
                rng, TEXTS, 50 if table == "genres" else 100
            )
            values["title"] = _pick_possibly_invalid(rng, TEXTS, 255)
            values["release_year"] = _pick_possibly_invalid(rng, YEARS)
            values["duration_seconds"] = rng.choice(DURATIONS)
            lines.append(
                make_feed_line(
                    next(line_ids),
                    statement_id,
                    table,
                    operation,
                    **values,
                    **_times(rng),
                )
            )
    return lines


def _requests(rng, ids):
    type_weights = {
        "add_client": 6,
        "add_phone": 20,
        "change_client": 40,
        "delete_phone": 20,
    }
    type_weights.update(delete_client=2, find_client=25, ADD_PHONE=1)
    requests = []
    for request_id in [-LARGE_ID, LARGE_ID, *rng.sample(range(-100, 10**6), 400)]:
        (request_type,) = rng.choices(list(type_weights), list(type_weights.values()))
        values = {
            "first_name": _pick_possibly_invalid(rng, TEXTS[:6], 100),
            "last_name": _pick_possibly_invalid(rng, TEXTS[:2], 100),
            "email": _pick_possibly_invalid(
                rng, [*EMAILS, f"own{request_id}@x.test"], 255
            ),
            "phone": _pick_possibly_invalid(rng, PHONE_NUMBERS, 20),
        }
        if request_type == "find_client":
            values = {field: rng.choice(SEARCH_TERMS + [None] * 25) for field in values}
        phone_numbers = [
            _pick_possibly_invalid(rng, PHONE_NUMBERS, 20)
            for _ in range(rng.randrange(4))
        ]
        values["phones"] = rng.choice([None, phone_numbers, phone_numbers])
        client_id = _pick_possibly_invalid(
            rng, ids["client_id"][: rng.choice([3, 30, 30])]
        )
        requests.append(
            make_request(request_id, request_type, client_id, **values, **_times(rng))
        )
    return requests


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
