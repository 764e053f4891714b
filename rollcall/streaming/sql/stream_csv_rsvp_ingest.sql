SELECT line_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome,
    event_rsvp_id, event_id, membership_id, rsvp_status_code, responded_time
FROM upload_lines LEFT JOIN uploaded_rsvps USING (line_id)
WHERE file_name = 'event_rsvps.csv'
