${yearly_ratings}
