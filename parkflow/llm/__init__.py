"""Training-corpus preparation: language, quality and toxicity scoring, duplicate
removal, benchmark decontamination, source mixing, token counting and encoding.

Operators take and return DataFrames; ``parkflow.llm.jobs`` applies them to a
folder of Parquet tables.
"""
