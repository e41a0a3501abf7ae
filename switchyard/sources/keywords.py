"""Header keywords that map an uploaded file's columns to canonical fields.

For each field the keywords are listed in priority order. A header matches a field
when its normalised text equals a keyword; failing that, when it contains a keyword
longer than 2 characters as a whole word. The first matching header in file order wins.
"""

# Canonical CDR upload fields and their header keywords, in priority order.
CDR_HEADER_KEYWORDS: dict[str, list[str]] = {
    "user": ["user name", "agent name", "employee", "staff", "agent", "seat", "login", "extension", "user"],
    "direction": ["direction", "call direction", "call type", "type"],
    "answered": ["answer indicator", "answered", "answer", "connected", "status", "result", "disposition"],
    "answered_ext": ["answered by extension", "answered extension", "answer extension", "answered ext"],
    "duration": ["duration (hh:mm:ss)", "duration", "talk time", "length", "handle time", "dur"],
    "date": ["start date (mm/dd/yyyy)", "start date", "call date", "date (mm/dd/yyyy)", "date"],
    "time": ["start time (hh:mm:ss) central", "start time", "call time", "time"],
    "source_file": ["source file", "source", "file name"],
    "caller_id_name": ["caller id name", "caller name", "caller"],
    "calling_tn": ["calling tn", "calling number", "caller number", "from number", "ani", "calling party", "from"],
    "called_tn": ["called tn", "called number", "dialed number", "to number", "dnis", "called party", "destination", "to"],
    "local_call_id": ["local call id", "local id"],
    "remote_call_id": ["remote call id", "remote id"],
    "call_result": ["call result", "call disposition", "disposition", "result"],
}

# Canonical mapping (branch/staff roster) upload fields and their header keywords.
MAPPING_HEADER_KEYWORDS: dict[str, list[str]] = {
    "branch_id": ["branch #", "branch number", "branch id", "branch no"],
    "branch_name": ["branch name", "branch"],
    "address": ["address"],
    "phone": ["phone"],
    "fax": ["fax"],
    "opened": ["opened", "open date"],
    "dm_name": ["district manager", "manager", "dm"],
    "staff_name": ["staff name", "agent name", "employee", "staff", "agent", "name"],
    "extension": ["extension", "ext"],
    "cdr_name": ["cdr name", "user name", "username", "cdr", "seat"],
}

# Fields a file must have before any of its rows is loaded.
CDR_REQUIRED_FIELDS = ["direction"]
MAPPING_REQUIRED_FIELDS = ["branch_name", "dm_name"]

# File extensions a load accepts; legacy .xls is refused.
ACCEPTED_FILE_TYPES = ["csv", "xlsx", "xlsm"]
