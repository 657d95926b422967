${first_rt}
