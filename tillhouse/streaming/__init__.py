"""Tables that are updated incrementally as sales arrive.

A sale can arrive months late, so no watermark is set and late data is never dropped. The state
is therefore as large as the result, and is kept in the published table instead of a state store.
"""
