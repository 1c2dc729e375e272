"""Pure-Python reference for the batch jobs. Applies edits sequentially, as a database would."""

from collections import Counter, defaultdict

from rolodisc.schema import SPECS

MAX_LENGTHS = {"first_name": 100, "last_name": 100, "email": 255}
MAX_PHONE_LENGTH = 20
EDIT_TYPES = (
    "add_client",
    "add_phone",
    "change_client",
    "delete_phone",
    "delete_client",
)
TABLE_LOAD_ORDER = [
    *["artists", "genres", "albums", "compilations"],
    *["artist_genre", "artist_album", "tracks", "compilation_track"],
]


def fits(text, max_length):
    return text is not None and len(text.rstrip(" ")) <= max_length


class ReferenceDirectory:
    """In-memory client and phone tables that track request outcomes and client version history."""

    def __init__(self, tables):
        self.clients = {
            row["client_id"]: dict(row) for row in tables["directory_clients"]
        }
        self.phones = defaultdict(list)
        for row in tables["phones"]:
            self.phones[row["client_id"]].append((row["phone_id"], row["phone_number"]))
        self.last_client = max([*self.clients, *self.phones], default=0)
        self.last_phone = max((row["phone_id"] for row in tables["phones"]), default=0)
        self.holders = Counter(client["email"] for client in self.clients.values())
        self.added_by, self.outcomes = {}, []
        self.versions = {
            client_id: [(None, dict(row))] for client_id, row in self.clients.items()
        }

    def run(self, requests, request_types=EDIT_TYPES, order=("request_id",)):
        requests_by_id = {
            row["request_id"]: row
            for row in requests
            if row["request_type"] in request_types
        }
        for row in sorted(
            requests_by_id.values(), key=lambda row: [row[column] for column in order]
        ):
            result = getattr(self, row["request_type"])(row)
            if isinstance(result, int):
                outcome = ("applied", None, result)
            elif result in ("noop", "not_found"):
                outcome = (result, None, 0)
            else:
                outcome = ("rejected", result, 0)
            self.outcomes.append((row["request_id"], row["request_type"], *outcome))
        return self

    def add_client(self, row):
        phone_numbers = row["phones"] or []
        fields_to_validate = [
            name for name in MAX_LENGTHS if name != "email" or row[name] is not None
        ]
        if not all(fits(row[name], MAX_LENGTHS[name]) for name in fields_to_validate):
            return "invalid"
        if not all(fits(number, MAX_PHONE_LENGTH) for number in phone_numbers):
            return "invalid"
        values = {
            name: row[name] and row[name][:max_length]
            for name, max_length in MAX_LENGTHS.items()
        }
        if self._is_taken(values["email"], by_other_than=None):
            return "email_taken"
        self.last_client += 1
        self.clients[self.last_client] = {"client_id": self.last_client, **values}
        self.holders[values["email"]] += 1
        self.added_by[self.last_client] = row["request_id"]
        for number in phone_numbers:
            self._store_phone(self.last_client, number)
        return 1

    def add_phone(self, row):
        if row["client_id"] is None or not fits(row["phone"], MAX_PHONE_LENGTH):
            return "invalid"
        if not self._can_name(row["client_id"]):
            return "unknown_client"
        self._store_phone(row["client_id"], row["phone"])
        return 1

    def change_client(self, row):
        client_id = row["client_id"]
        fields_to_update = [name for name in MAX_LENGTHS if row[name]]
        if not fields_to_update:
            return "noop"
        if not all(fits(row[name], MAX_LENGTHS[name]) for name in fields_to_update):
            return "invalid"
        if not self._can_name(client_id):
            return "not_found"
        values = {name: row[name][: MAX_LENGTHS[name]] for name in fields_to_update}
        if self._is_taken(values.get("email"), by_other_than=client_id):
            return "email_taken"
        updated_client = {**self.clients[client_id], **values}
        if updated_client != self.clients[client_id]:
            self.versions[client_id].append((row["request_id"], updated_client))
        self.holders[self.clients[client_id]["email"]] -= 1
        self.holders[updated_client["email"]] += 1
        self.clients[client_id] = updated_client
        return 1

    def delete_phone(self, row):
        if row["client_id"] in self.added_by:
            return "not_found"
        previous_phones = self.phones[row["client_id"]]
        self.phones[row["client_id"]] = [
            phone for phone in previous_phones if phone[1] != row["phone"]
        ]
        return len(previous_phones) - len(self.phones[row["client_id"]]) or "not_found"

    def delete_client(self, row):
        if not self._can_name(row["client_id"]):
            return "not_found"
        self.holders[self.clients.pop(row["client_id"])["email"]] -= 1
        self.phones.pop(row["client_id"], None)
        self.versions[row["client_id"]].append((row["request_id"], None))
        return 1

    def tables(self):
        phones = [
            (phone_id, client_id, number)
            for client_id, entries in self.phones.items()
            for phone_id, number in entries
        ]
        return {"directory_clients": list(self.clients.values()), "phones": phones}

    def listing(self):
        rows = []
        for client_id, client in self.clients.items():
            phone_numbers = [number for _, number in self.phones[client_id]]
            origin = (
                ("added", self.added_by[client_id])
                if client_id in self.added_by
                else ("stored", client_id)
            )
            joined_numbers = "|".join(sorted(set(phone_numbers) - {""}))
            rows.append((*origin, *client.values(), len(phone_numbers), joined_numbers))
        return rows

    def nested_listing(self):
        return [
            (
                *client.values(),
                list(dict.fromkeys(n for _, n in sorted(self.phones[client_id]) if n)),
            )
            for client_id, client in self.clients.items()
        ]

    def history(self):
        rows = []
        for client_id, versions in self.versions.items():
            end_request_ids = [valid_from for valid_from, _ in versions[1:]] + [None]
            for version, ((valid_from, client), valid_to) in enumerate(
                zip(versions, end_request_ids), start=1
            ):
                if client:
                    values = [client[name] for name in MAX_LENGTHS]
                    rows.append(
                        (
                            client_id,
                            version,
                            *values,
                            valid_from,
                            valid_to,
                            valid_to is None,
                        )
                    )
        return rows

    def _can_name(self, client_id):
        return client_id in self.clients and client_id not in self.added_by

    def _is_taken(self, email, by_other_than):
        is_own_email = (
            by_other_than in self.clients
            and self.clients[by_other_than]["email"] == email
        )
        return email is not None and self.holders[email] > int(is_own_email)

    def _store_phone(self, client_id, number):
        self.last_phone += 1
        self.phones[client_id].append((self.last_phone, number[:MAX_PHONE_LENGTH]))


def load(tables, batch_column):
    """Load feed inserts in atomic batches grouped by target table and ``batch_column``.

    Return the loaded tables and a (batch id, table, lines, rejection reason) tuple per batch.
    """
    loaded = {name: list(tables[name]) for name in TABLE_LOAD_ORDER}
    inserts = {
        row["line_id"]: row for row in tables["catalog_feed"] if row["verb"] == "insert"
    }
    batches = defaultdict(list)
    for row in inserts.values():
        if row["target_table"] in loaded:
            batches[
                TABLE_LOAD_ORDER.index(row["target_table"]), row[batch_column]
            ].append(row)
    keys_by_table = {
        name: {_get_primary_key(name, row) for row in rows}
        for name, rows in loaded.items()
    }
    outcomes = []
    for (table_index, batch_id), lines in sorted(batches.items()):
        name = TABLE_LOAD_ORDER[table_index]
        rows = [_to_stored_row(name, row) for row in lines]
        reason = _find_first_violation(name, lines, keys_by_table, loaded["genres"])
        outcomes.append((batch_id, name, lines, reason))
        if reason is None:
            loaded[name] += rows
            keys_by_table[name].update(_get_primary_key(name, row) for row in rows)
    return loaded, outcomes


def replay(tables):
    """Apply inserts and cascading deletes in statement order.

    Return rows by table and primary key, and rejection reasons by line id.
    """
    state = {
        name: {_get_primary_key(name, row): row for row in tables[name]}
        for name in TABLE_LOAD_ORDER
    }
    statements = defaultdict(dict)
    rejection_reasons = {}
    for row in tables["catalog_feed"]:
        if row["target_table"] in state and row["verb"] in ("insert", "delete"):
            statements[row["statement_id"], row["verb"], row["target_table"]][
                row["line_id"]
            ] = row

    def cascade_delete(name, keys):
        deleted_keys = {key for key in keys if state[name].pop(key, None)}
        for child, rows in state.items():
            for fk in SPECS[child].foreign_keys:
                if deleted_keys and fk.parent == name:
                    cascade_delete(
                        child,
                        [
                            key
                            for key, row in rows.items()
                            if (row[fk.name],) in deleted_keys
                        ],
                    )

    for (_, operation, name), lines_by_id in sorted(statements.items()):
        lines = lines_by_id.values()
        if operation == "delete":
            cascade_delete(name, [_get_primary_key(name, row) for row in lines])
        elif reason := _find_first_violation(
            name, lines, state, state["genres"].values()
        ):
            rejection_reasons.update(dict.fromkeys(lines_by_id, reason))
        else:
            for row in lines:
                state[name][_get_primary_key(name, row)] = {
                    **_to_stored_row(name, row),
                    "line_id": row["line_id"],
                }
    return state, rejection_reasons


def _find_first_violation(table_name, lines, keys_by_table, genres):
    field_values = [
        (field, row[field.name]) for row in lines for field in SPECS[table_name].fields
    ]
    if any(field.required and value is None for field, value in field_values):
        return "not_null"
    if any(
        field.max_length and not fits(value, field.max_length)
        for field, value in field_values
    ):
        return "length"
    if len(
        {_get_primary_key(table_name, row) for row in lines}.difference(
            keys_by_table[table_name]
        )
    ) < len(lines):
        return "primary_key"
    if table_name == "genres":
        new_names = {_to_stored_row(table_name, row)["name"] for row in lines} - {
            row["name"] for row in genres
        }
        if len(new_names) < len(lines):
            return "unique"
    if any(
        field.parent and (value,) not in keys_by_table[field.parent]
        for field, value in field_values
    ):
        return "foreign_key"
    return None


def _get_primary_key(table_name, row):
    return tuple(row[column] for column in SPECS[table_name].key)


def _to_stored_row(table_name, row):
    stored_row = {column: row[column] for column in SPECS[table_name].columns}
    for field in SPECS[table_name].fields:
        if field.max_length and row[field.name]:
            stored_row[field.name] = row[field.name][: field.max_length]
    return stored_row
