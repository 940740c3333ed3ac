"""Transforms that flatten nested feed documents into table rows.

Each feed is first projected to the needed fields and reduced to its latest documents, which is its
only shuffle. Unnesting and deduplicating keys within a document are then narrow transformations.
"""
