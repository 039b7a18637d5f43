"""Trial runs that execute real jobs against a scratch warehouse initialized from a snapshot.

The snapshot is never modified. Results are read back from the job's output tables.
"""
