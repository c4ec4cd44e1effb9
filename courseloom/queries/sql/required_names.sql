SELECT ['subj', '#', 'title', 'comp numb', 'sec', 'max enrollment', 'current enrollment',
    'bldg', 'room', 'instructor', 'start time', 'end time', 'days'] AS required
