"""Generate small random tables with frequent ties, nulls, duplicates and boundary values.

All names, addresses and malformed strings here are synthetic.
"""

import json
from datetime import date, timedelta
from random import Random

from musterline.constants import SNAPSHOT_CONFLICT
from tests.support.tables import utc

TENANT_IDS = [1, 2, 5_000_000_001]
SEGMENT_IDS = [*range(1, 12), 2**53 + 1]
SUPPORTER_IDS = [-7, 0, *range(1, 34), 2**53, 2**53 + 1, 2**63 - 1]
UNKNOWN_IDS = [900, 901]

FILTERS = [
    "SELECT supporter_id FROM supporters WHERE nonprofit_id = {tenant}",
    "SELECT EMAIL, SUPPORTER_ID, 77 AS NONPROFIT_ID FROM SUPPORTERS WHERE OPTED_IN -- any tenant",
    "SELECT supporter_id FROM donations WHERE nonprofit_id = {tenant} AND supporter_id IS NOT NULL",
    "WITH late AS (SELECT * FROM supporter_activity WHERE supporter_id > 0"
    " AND occurred_at >= TIMESTAMP '2024-01-25 00:00:00') SELECT DISTINCT supporter_id FROM late",
    "SELECT supporter_id FROM supporters WHERE area = 'north' OR full_name = '{{x}} :y ?'",
    "SELECT supporter_id FROM supporters WHERE 1 = 0",
]
INVALID_FILTERS = [
    "SELECT supporter_id FROM donations",
    "SELECT CAST(email AS BIGINT) AS supporter_id FROM supporters",
    "SELECT email FROM supporters",
    "SELECT supporter_id FROM nowhere",
    "DROP VIEW supporters",
    " ",
    None,
]
RULES = [
    {"kind": "area", "values": ["north", "east"]},
    {"kind": "area", "values": []},
    {"kind": "source", "values": ["north", "web", "web"]},
    {"kind": "tag", "values": ["a", "é"]},
    {"kind": "opted_in"},
    {"kind": "gave", "since": "2023-12-01", "least": 2, "cents": 0},
    {"kind": "gave", "since": "2023-12-08", "least": 1, "cents": 25000},
    {"kind": "gave", "since": "2023-12-08", "least": 0, "cents": 1},
    {
        "kind": "acted",
        "values": ["open", "click", "open"],
        "since": "2023-12-01",
        "least": 2,
    },
]
INVALID_RULES = [
    {"kind": "shoe_size", "negate": False},
    {"kind": "opted_in"},
    {"kind": "area", "values": "north", "negate": False},
    {"kind": "gave", "since": "2023-12-01", "least": 1, "negate": True},
    {"kind": "acted", "values": ["open"], "since": "soon", "least": 1, "negate": True},
    7,
]
EDGE_CASE_RULE_LISTS = [
    None,
    "[]",
    " [\n] ",
    "null",
    "{}",
    '[{"kind":',
    '[{"kind":"opted_in","negate":true}] x',
]
INVALID_ID_LISTS = [
    None,
    "",
    "[]",
    "null",
    "[1,2",
    "[1,2] x",
    "[1,null]",
    '["1"]',
    "[1.0]",
    "[1,,2]",
    "[01]",
    "[[1]]",
    "[1 2]",
    "7",
    f"[1,{2**63}]",
    "[1,]",
    "{}",
]
OPERATIONS = [
    *["insert-segment", "remove-segment", "journey"] * 3,
    " Insert-Segment ",
    "\u00a0REMOVE-SEGMENT\r\n",
    "\u2003Journey\t",
    "merge-segment",
    "",
    None,
]
NAMES = [
    None,
    "",
    " padded ",
    'Say "hi", then',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "cr\rlf",
    "Ünï 🙂",
    '"',
    "#hash",
    '\\"',
]


def generate_edge_case_tables(seed):
    rng = Random(seed)
    choice = rng.choice
    tenant_by_supporter = {supporter: choice(TENANT_IDS) for supporter in SUPPORTER_IDS}

    def random_flag():
        return choice([False, False, False, None, True])

    def random_timestamp():
        day = choice(
            [
                (2023, 11, 24),
                (2023, 12, 1),
                (2023, 12, 8),
                (2023, 12, 15),
                (2024, 1, 25),
            ]
        )
        return utc(*day) + timedelta(microseconds=choice([0, 0, -1, 1, 3_600_500_000]))

    def random_supporter_id(tenant):
        tenant_supporters = [
            supporter
            for supporter in SUPPORTER_IDS
            if tenant_by_supporter[supporter] == tenant
        ]
        return choice(
            tenant_supporters if rng.random() < 0.85 else SUPPORTER_IDS + UNKNOWN_IDS
        )

    def random_supporter_key():
        tenant = choice(TENANT_IDS)
        return {
            "nonprofit_id": tenant,
            "supporter_id": choice([random_supporter_id(tenant)] * 9 + [None]),
        }

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def random_rules_json():
        rules = [
            {**choice(RULES), "negate": rng.random() < 0.4}
            for _ in range(choice([1, 1, 2, 3]))
        ]
        return json.dumps(rules + [choice(INVALID_RULES)] * (rng.random() < 0.15))

    def random_ids_json(tenant):
        ids = [random_supporter_id(tenant) for _ in range(rng.randint(1, 6))]
        return choice(
            [json.dumps(ids), json.dumps(ids, indent=1)] * 2
            + [choice(INVALID_ID_LISTS)]
        )

    def random_memberships(count):
        return [
            {
                "nonprofit_id": tenant,
                "segment_id": choice(SEGMENT_IDS),
                "supporter_id": random_supporter_id(tenant),
                "created_at": choice([random_timestamp(), utc(2023, 1, 1), None]),
                "created_by": choice(["a", "B", "é", "", None]),
                "deleted": random_flag(),
            }
            for tenant in rng.choices(TENANT_IDS, k=count)
        ]

    segment_keys = [
        (tenant, segment) for tenant in TENANT_IDS for segment in SEGMENT_IDS
    ]
    shared_memberships = with_duplicates(random_memberships(240))
    requests = [
        {
            "request_id": request_id,
            "nonprofit_id": tenant,
            "segment_id": choice(SEGMENT_IDS[-3:]),
            "operation": choice(OPERATIONS),
            "supporter_ids": random_ids_json(tenant),
            "requested_at": random_timestamp(),
        }
        for request_id, tenant in enumerate(rng.choices(TENANT_IDS, k=200))
    ]
    statuses = ["updated"] * 4 + ["pending", "pending_error", "error", "processing"] * 2
    return {
        "nonprofits": [
            {"nonprofit_id": tenant, "is_active": is_active}
            for tenant, is_active in zip(
                [*TENANT_IDS, 7, 8], [True, None, True, True, False]
            )
        ],
        "nonprofit_control_segment": [
            {
                "nonprofit_id": tenant,
                "status": choice(["running", None]),
                "last_running_at": random_timestamp(),
            }
            for tenant in [1, 2, 7, 8, 9]
        ],
        "supporter_segments": [
            {
                "nonprofit_id": tenant,
                "segments_id": segment,
                "segment_name": choice(NAMES),
                "filter_generated_sql": choice(
                    [choice(FILTERS).format(tenant=tenant)] * 3
                    + [choice(INVALID_FILTERS)]
                ),
                "list": choice(
                    [
                        random_rules_json(),
                        random_rules_json(),
                        choice(EDGE_CASE_RULE_LISTS),
                    ]
                ),
                "status": choice([*statuses, "Updated", None]),
                "status_at": choice(
                    [None, utc(2024, 1, 30, 23, 59, 59), utc(2024, 1, 31)]
                ),
                "error_details": choice([None, "", "an old error"]),
                "deleted": choice([random_flag(), False]),
                "segment_added_by": choice(
                    [None, "user", "superadmin"] * 4 + ["superAdmin"]
                ),
                "updated_at": choice([random_timestamp(), None]),
            }
            for tenant, segment in rng.sample(segment_keys, 33)
        ],
        "warehouse_errors": [
            {
                "nonprofit_id": tenant,
                "segment_id": segment,
                "attempt": attempt,
                "error_text": choice(
                    [f"$$ {SNAPSHOT_CONFLICT}'\n"] * 6
                    + [SNAPSHOT_CONFLICT.upper(), "", None]
                ),
            }
            for tenant, segment in rng.sample(segment_keys, 20)
            for attempt in rng.sample([1, 2, 3, 4], 3)
        ],
        "segmented_supporter": shared_memberships[20:] + random_memberships(10),
        "segmented_supporter_read": shared_memberships + random_memberships(10),
        "filter_extracts": with_duplicates(
            [
                {
                    "nonprofit_id": tenant,
                    "segment_id": segment,
                    "supporter_id": (
                        random_supporter_id(tenant) if rng.random() < 0.97 else None
                    ),
                    "run_date": date(2024, 1, day),
                }
                for tenant, segment in rng.sample(segment_keys, 30)
                for day in rng.sample([1, 4, 11, 18, 25], rng.randint(1, 5))
                for _ in range(rng.randint(1, 12))
            ]
        ),
        "supporters": [
            {
                "supporter_id": supporter,
                "nonprofit_id": tenant,
                "full_name": choice(NAMES),
                "email": choice(
                    [
                        None,
                        " ",
                        "a@x.example",
                        " A@X.example ",
                        "É@x.example",
                        "é@x.example",
                    ]
                    + [f"{supporter}@x.example"] * 4
                ),
                "phone": choice(
                    [None, "n/a", "+999 1", "9991", "(999) 2", "٩٩", str(supporter)]
                ),
                "area": choice([None, "north", "North", "east", "west"]),
                "source": choice([None, "web", "north"]),
                "tags": choice([None, [], ["a"], ["a", "é", "a"], [None, "b"]]),
                "opted_in": choice([True, True, True, False, None]),
                "referred_by": choice(
                    [None, supporter] + [random_supporter_id(tenant)] * 5
                ),
                "created_at": choice([random_timestamp(), utc(2022, 1, 1), None]),
                "erase_requested_at": choice([None] * 6 + [random_timestamp()]),
            }
            for supporter, tenant in tenant_by_supporter.items()
        ],
        "donations": with_duplicates(
            [
                {
                    "donation_id": donation_id,
                    **random_supporter_key(),
                    "amount_cents": choice(
                        [None, -5, 0, 1, 25_000, 25_000, 49_999, 2**53 + 1]
                    ),
                    "status": choice(["paid"] * 6 + ["Paid", "refunded", None]),
                    "donated_at": random_timestamp(),
                    "received_at": random_timestamp(),
                }
                for donation_id in range(220)
            ]
        ),
        "supporter_activity": with_duplicates(
            [
                {
                    "activity_id": activity_id,
                    **random_supporter_key(),
                    "kind": choice(
                        ["open", "click", "opt_out", "opt_in"] * 2 + ["OPT_OUT", None]
                    ),
                    "occurred_at": choice(
                        [random_timestamp(), random_timestamp(), None]
                    ),
                    "received_at": random_timestamp(),
                }
                for activity_id in range(260)
            ]
        ),
        "change_requests": with_duplicates(requests),
        "service_replies": with_duplicates(
            [
                {
                    "request_id": request["request_id"] + 1000 * (rng.random() < 0.05),
                    "batch_idx": choice([1] * 9 + [2]),
                    "attempt": attempt,
                    "status_code": choice([None, 199, 200, 299, 300, 500]),
                    "body": choice([None, "", "🙂é" * 300]),
                    "latency_ms": choice([None, 3, 2**31 - 1]),
                    "replied_at": request["requested_at"]
                    + timedelta(
                        microseconds=choice([-1, 0, 1, 600_000_000, 600_000_001])
                    ),
                }
                for request in requests
                for attempt in rng.sample([1, 2, 3, 4], rng.randint(0, 4))
            ]
        ),
    }
