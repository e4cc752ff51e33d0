"""Jobs: each takes a session and an input folder and returns its result as a DataFrame.

``inputs.Inputs`` derives the shared frames (silver base, legs, rotations,
crew days) once per job; ``layers`` builds, validates and exports the bronze,
silver and gold layers; ``jobs`` holds one entry point per report.
"""
