"""File-backed stand-ins for a document database and a time-series HTTP endpoint.

Each call writes one JSON file into a folder, so tests can read back what the
executor-side writers sent. Made up for the tests; no real service is involved.
"""

import json
import os
import uuid


class FolderDocumentClient:
    def __init__(self, folder):
        self.folder = folder

    def upsert_many(self, ops):
        with open(os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump([[k, d] for k, d in ops], f, default=str)


class FolderPointSender:
    def __init__(self, folder, fail=False):
        self.folder = folder
        self.fail = fail

    def ensure_database(self, name):
        os.makedirs(os.path.join(self.folder, name), exist_ok=True)

    def post(self, db, body, timeout):
        if self.fail:
            raise OSError("made-up outage for the test")
        with open(os.path.join(self.folder, db, f"post-{uuid.uuid4().hex}.txt"), "wb") as f:
            f.write(body)
