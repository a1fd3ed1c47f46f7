"""Lazy DataFrame operators: cleaning, consolidation, rollups, the study and audits."""
