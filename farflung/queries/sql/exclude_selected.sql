SELECT point_id, label FROM points ANTI JOIN shortlists USING (point_id)
