"""Structured Streaming jobs that incrementally update tables as trip files arrive.

Trips can arrive months late and must still be counted, so no job uses a watermark. To keep state
small, the state store holds only aggregates whose cardinality is bounded by the time range. State that
grows with trip volume is stored in Parquet, where each micro-batch reads only the months it affects.
"""
