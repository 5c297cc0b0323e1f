"""Plans: whole jobs built from operators (profile, VoID, table-level jobs)."""
