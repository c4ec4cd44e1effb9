"""Key columns and explicit schemas shared by all jobs. Schemas are never inferred from data."""

# Course codes, registration numbers and rooms are scoped to a school ("site") and term,
# so their keys are prefixed with those two columns.
TERM_KEY = ["site_id", "term_id"]
COURSE_CODE_KEY = [*TERM_KEY, "subject", "number"]
COURSE_KEY = [*COURSE_CODE_KEY, "title"]
REGISTRATION_KEY = [*TERM_KEY, "crn", "sec"]
SECTION_KEY = [*COURSE_KEY, "crn", "sec", "max_enrollment", "current_enrollment"]
ROOM_KEY = [*TERM_KEY, "building", "room"]
SITE_COURSE_KEY = ["site_id", "subject", "number"]
SITE_URL_KEY = ["site_id", "url"]

# Two-digit suffix that follows the year in a term ID.
SEASON_CODES = {"spring": "01", "summer": "06", "fall": "09"}

BLOCK_FIELDS = [
    "crn",
    "sec",
    "building",
    "room",
    "instructor",
    "start_time",
    "end_time",
]

RECORD_SCHEMA = (
    "subject string, number string, title string, crn bigint, sec string, "
    "max_enrollment bigint, current_enrollment bigint, building string, room string, "
    "instructor string, start_time string, end_time string, days string"
)
POLL_SCHEMA = (
    "site_id bigint, term_id string, crn bigint, sec string, poll_id bigint, "
    "polled_at timestamp, max_enrollment bigint, current_enrollment bigint"
)

TABLE_SCHEMAS = {
    "sites": "site_id bigint, site_name string, catalog_url string, index_urls array<string>",
    "page_captures": (
        "page_id bigint, site_id bigint, url string, fetched_at timestamp, http_status int, "
        "html string"
    ),
    "csv_downloads": (
        "file_id bigint, site_id bigint, url string, fetched_at timestamp, http_status int"
    ),
    "csv_lines": "file_id bigint, line_no bigint, line string",
    "enrollment": f"site_id bigint, term_id string, {RECORD_SCHEMA}",
    "course_desc": (
        "site_id bigint, term_id string, subject string, number string, description string"
    ),
    "seat_polls": (
        "poll_id bigint, site_id bigint, term_id string, crn bigint, sec string, "
        "max_enrollment bigint, current_enrollment bigint, polled_at timestamp, "
        "received_at timestamp"
    ),
    "pages": "page_id bigint, url string, html string",
}

# Schemas of the published documents.
OPTION_SCHEMA = "id string, label string"
BLOCK_TYPE = (
    "struct<crn:bigint,sec:string,building:string,room:string,instructor:string,"
    "start_time:string,end_time:string>"
)
DAYS_TYPE = f"array<struct<day:string,blocks:array<{BLOCK_TYPE}>>>"
SECTIONS_TYPE = f"array<struct<id:string,crn:bigint,sec:string,days:{DAYS_TYPE}>>"
DOCUMENT_SCHEMA = (
    "course struct<id:string,subject:string,number:string,title:string,description:string,"
    f"sections:{SECTIONS_TYPE}>"
)
