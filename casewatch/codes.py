"""Code lookup tables for the report feed, and default reference lists for data folders that provide none."""

# Labels for the feed's code values.
DRUG_ROLES = {"1": "suspect", "2": "concomitant", "3": "interacting"}
REPORTER_TYPES = {
    "1": "physician",
    "2": "pharmacist",
    "3": "other_hcp",
    "5": "consumer",
}
SEXES = {"0": "unknown", "1": "male", "2": "female"}
REACTION_OUTCOMES = {
    "1": "recovered",
    "2": "recovering",
    "3": "not_recovered",
    "4": "fatal",
    "5": "unknown",
    "6": "recovered_with_sequelae",
}

# SQL predicates on a drug row, for use in filters and aggregates.
IS_SUSPECT = "drug_role = '1'"
IS_CONCOMITANT = "drug_role = '2'"
IS_INTERACTING = "drug_role = '3'"

# Source endpoint recorded in audit rows.
ENDPOINT = "/drug/event"

# Default watchlist of six mental-health medications, and the search terms used to fetch their reports.
DEFAULT_LISTS = {
    "watchlist": [
        (0, "adderall", "Adderall (amphetamine)"),
        (1, "ritalin", "Ritalin (methylphenidate)"),
        (2, "xanax", "Xanax (alprazolam)"),
        (3, "lexapro", "Lexapro (escitalopram)"),
        (4, "olanzapine", "Olanzapine"),
        (5, "seroquel", "Seroquel (quetiapine)"),
    ],
    "search_targets": [
        (1, "main", "adderall", "amphetamine"),
        (2, "main", "methylphenidate", "methylphenidate"),
        (3, "main", "alprazolam", "alprazolam"),
        (4, "main", "escitalopram", "escitalopram"),
        (5, "main", "olanzapine", "olanzapine"),
        (6, "main", "quetiapine", "quetiapine"),
        (7, "topup", "lexapro", "escitalopram oxalate"),
        (8, "topup", "celexa", "escitalopram"),
        (9, "topup", "zyprexa", "olanzapine"),
        (10, "topup", "klonopin", "alprazolam"),
        (11, "topup", "quetiapine", "quetiapine fumarate"),
    ],
}
