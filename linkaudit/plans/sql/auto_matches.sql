SELECT * FROM decisions WHERE decision = 'auto' AND n_candidates IS DISTINCT FROM '0'
