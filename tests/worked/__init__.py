"""Small examples with hand-computed expected results. All listings are synthetic."""
