"""Sources of points: raw text lines, meter readings, change feeds, random points."""
